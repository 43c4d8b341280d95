"""A mergeable quantile sketch with bounded relative error (DDSketch; Masson et al., 2019), stored as DataFrame rows.

A sketch counts non-negative values in buckets of geometrically increasing width. Merging sums the bucket counts,
so the result is independent of row order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Values below this threshold go into the null bucket, which represents 0.
_MIN_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null column ``value_col`` per group, as ``(*keys, bucket, count)`` rows."""
    bucket = F.when(
        F.col(value_col) >= _MIN_VALUE,
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` of values and one estimate column per entry in ``quantiles``.

    A sketch has about 115 rows per order of magnitude that its values span, regardless of the number of values.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR),
        F.lit(0.0),
    )
    quantile_cols = [
        F.min(F.when(F.col("so_far") >= q * F.col("total"), bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
