"""Per-group maximum rows, top-N selection and ranking, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.operators.joins import join_group_columns
from reviewscope.session import checkpoint


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` values (nulls lowest) for each key, along with ``extra_aggs``."""
    values = F.struct(*[name for name in rows.columns if name not in keys])
    max_rows = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_row"), *extra_aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return max_rows.select(*columns, *max_rows.columns[len(keys) + 1 :])


def get_window_group_limit(rows: DataFrame) -> int:
    """Return the largest ``n`` for which Spark limits each group to its top ``n`` rows before the shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in the column named by ``rank``."""
    if n <= get_window_group_limit(rows):
        ranked = rows.withColumn(
            rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        running_counts = with_running_total(rows, keys, order, F.lit(1))
        ranked = running_counts.select(
            *rows.columns, (F.col("weight_before") + 1).try_cast("int").alias(rank)
        )
    return ranked.filter(F.col(rank) <= n)


def top_distinct_reviews(
    reviews: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ascending ``order`` values, deduplicated by ``review_id``."""
    with_sort_key = reviews.withColumn("_order", F.struct(*order))
    deduplicated = with_sort_key.groupBy(*keys, "review_id").agg(
        F.min_by(F.struct("*"), "_order").alias("row")
    )
    return top_rows(deduplicated.select("row.*"), keys, ["_order"], n, "hit_rank").drop(
        "_order"
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the summed weight of the group's preceding rows, and ``group_weight``, the group total.

    Rows are range-partitioned into evenly sized partitions. Each partition computes a local running sum,
    offset by the total of the preceding partitions.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned.withColumn("_weight", weight))

    group_window = Window.partitionBy(*keys)
    running_frame = Window.unboundedPreceding, Window.currentRow
    partition_offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.sum("_weight").alias("_total"))
        .withColumn(
            "_start",
            F.sum("_total").over(group_window.orderBy("_slice")) - F.col("_total"),
        )
        .withColumn("group_weight", F.sum("_total").over(group_window))
    )
    partition_window = (
        Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(*running_frame)
    )
    weight_before = (
        F.col("_start") + F.sum("_weight").over(partition_window) - F.col("_weight")
    )
    with_offsets = join_group_columns(
        partitioned, partition_offsets, [*keys, "_slice"], weight="_rows"
    )
    return with_offsets.select(
        *rows.columns, weight_before.alias("weight_before"), "group_weight"
    )


def rank_descending(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a greater ``value``) and ``group_rows``.

    Only the distinct values are sorted; their ranks are then joined back to the rows.
    """
    with_value = rows.withColumn("_value", value)
    value_counts = with_value.groupBy(*keys, "_value").agg(F.count("*").alias("_ties"))
    ranks = with_running_total(
        value_counts, keys, [F.desc("_value")], F.col("_ties")
    ).selectExpr(
        *value_counts.columns, "weight_before + 1 AS rank", "group_weight AS group_rows"
    )
    return join_group_columns(
        with_value, ranks, [*keys, "_value"], weight="_ties"
    ).drop("_value", "_ties")
