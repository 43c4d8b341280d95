"""Replay a stored table to an incremental job in batches, for example to run a backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.session import new_scratch_path
from reviewscope.sources.files import input_files

DEFAULT_BATCHES = 2
MAX_FILES_PER_BATCH = 2_000


def split_batches(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of roughly equal size by ``arrival_col``, which must be non-null."""
    if num_batches == 1:
        return [df]
    sort_key = F.col(arrival_col).cast("double")
    quantiles = df.agg(
        F.percentile_approx(sort_key, [i / num_batches for i in range(1, num_batches)])
    ).first()[0]
    bounds = [float("-inf"), *(quantiles or [0.0] * (num_batches - 1)), float("inf")]
    return [
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in zip(bounds, bounds[1:])
    ]


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in a directory, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    arrival_col: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a stored table in at least ``num_batches`` micro-batches, for jobs that do not depend on row order.

    A table with enough files is streamed in place. Otherwise it is first split into more files in a scratch directory.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(input_files(source_df)) < max(num_batches, 2):
        path = new_scratch_path(spark, "replay")
        for batch in split_batches(source_df, arrival_col, num_batches):
            batch.write.mode("append").parquet(path)
    num_files = len(input_files(spark.read.schema(schema).parquet(path)))
    return watch_folder(
        spark, path, schema, min(num_files // num_batches, MAX_FILES_PER_BATCH)
    )


def replay_in_steps(
    spark: SparkSession, path: str, schema: StructType, step: Column
) -> DataFrame:
    """Stream a stored table in ascending ``step`` order, regardless of its file layout.

    This copies the table, so use it only for jobs whose result depends on arrival order.
    """
    source_df = spark.read.schema(schema).parquet(path)
    scratch_path = new_scratch_path(spark, "replay")
    steps = sorted(source_df.agg(F.collect_set(step)).first()[0]) or [0]
    for step_value in steps:
        source_df.filter(step == step_value).write.mode("append").parquet(scratch_path)
    num_files = len(input_files(spark.read.schema(schema).parquet(scratch_path)))
    return watch_folder(
        spark, scratch_path, schema, min(num_files // len(steps), MAX_FILES_PER_BATCH)
    )
