"""Subtotals over apps and languages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grouping columns for each grain, in the order of Spark's grouping ids.
GRAINS = {
    "app_language": ["app_id", "language"],
    "app": ["app_id"],
    "language": ["language"],
}


def aggregate_by_grain(
    partials: DataFrame, grains: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` at each of the ``grains``, plus a grand total (grain ``all``) even for empty input."""
    grain_name = F.lit(list(GRAINS))[F.grouping_id().cast("int")]
    grouping_sets = partials.groupingSets(
        [GRAINS[grain] for grain in grains], "app_id", "language"
    )
    subtotals = grouping_sets.agg(grain_name.alias("grain"), *aggregates)
    grand_total = partials.agg(F.lit("all").alias("grain"), *aggregates)
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return combined.select("grain", "app_id", "language", *grand_total.columns[1:])
