"""Samples for trial runs: the first rows of a dump, or a sample stratified by app."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.ranking import with_running_total

_QUANTILE_ACCURACY = 10_000
_BUCKET_BITS = 12


def take_first_rows(df: DataFrame, position_col: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``position_col`` (a bigint, nulls last), numbered from 1 in ``place``."""
    if n < 0:
        raise ValueError(f"A limit cannot be negative: {n}")
    # Raw dumps can contain duplicate positions or rows. The row hash is a deterministic tie-breaker, and
    # the source partition id lets even identical rows spread across several tasks.
    candidates = prefilter_first_rows(df, position_col, n).withColumns(
        {"_tie": F.xxhash64(*df.columns), "_origin": F.spark_partition_id()}
    )
    running_counts = with_running_total(
        candidates, [], [F.asc_nulls_last(position_col), "_tie", "_origin"], F.lit(1)
    )
    return running_counts.select(
        *df.columns, (F.col("weight_before") + 1).alias("place")
    ).filter(F.col("place") <= n)


def prefilter_first_rows(df: DataFrame, position_col: str, n: int) -> DataFrame:
    """Return a small superset of the first ``n`` rows by ``position_col``, allowing Parquet predicate pushdown."""
    count = df.agg(F.count(position_col)).first()[0]
    if count <= n:
        return df
    quantile = min(n / count + 2 / _QUANTILE_ACCURACY, 1.0)
    cutoff = df.agg(
        F.percentile_approx(position_col, quantile, _QUANTILE_ACCURACY)
    ).first()[0]
    # Pad the cutoff because quantiles are computed as doubles, which lose precision for very large positions.
    return df.filter(
        F.col(position_col) <= min(cutoff + (abs(cutoff) >> 52), 2**63 - 1)
    )


def sample_per_app(
    reviews: DataFrame, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` rows from each app with ``n`` rows, adding ``n`` as ``app_rows``.

    The rows with the lowest seeded hashes of ``row_no`` are selected. A histogram of the hashes finds the
    boundary bucket in which an app's quota is reached; only that bucket is sorted, the others are just filtered.
    """
    hashed = reviews.withColumn("_draw", F.xxhash64(F.lit(seed), "row_no"))
    hashed = hashed.withColumn("_bucket", F.shiftright("_draw", 64 - _BUCKET_BITS))

    app_window = Window.partitionBy("app_id")
    preceding_count = F.sum("count").over(app_window.orderBy("_bucket")) - F.col(
        "count"
    )
    boundary_buckets = (
        hashed.groupBy("app_id", "_bucket")
        .count()
        .withColumn("app_rows", F.sum("count").over(app_window))
        .withColumn(
            "_still_wanted",
            F.ceil(F.col("app_rows") / downsample_factor) - preceding_count,
        )
        .filter("_still_wanted BETWEEN 1 AND count")
        .selectExpr("app_id", "app_rows", "_bucket AS _last_bucket", "_still_wanted")
    )
    with_boundaries = join_group_columns(
        hashed, boundary_buckets, ["app_id"], weight="app_rows"
    )
    boundary_sample = (
        with_boundaries.filter("_bucket = _last_bucket")
        .withColumn(
            "_place", F.row_number().over(app_window.orderBy("_draw", "row_no"))
        )
        .filter("_place <= _still_wanted")
    )
    columns = [*reviews.columns, "app_rows"]
    return (
        with_boundaries.filter("_bucket < _last_bucket")
        .select(columns)
        .union(boundary_sample.select(columns))
    )
