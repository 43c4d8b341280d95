"""Read and write the Parquet tables in a data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.schemas import TABLES
from reviewscope.sources.files import input_files, require_absent, row_group_sizes
from reviewscope.sources.keyed_table import KeyedTable, is_keyed_table

_MAX_REPARTITION_FILES = 32
_MIN_REPARTITION_BYTES = 1 << 20
# Spark's minimum split size when dividing a file among tasks.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stored_table(spark, table_path(data_dir, name), TABLES[name])


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet or a job-maintained ``KeyedTable`` with the given schema."""
    if not is_keyed_table(spark, path):
        return spark.read.schema(schema).parquet(path)
    # Merged reviews come from several dumps and crawls, so only review_id can serve as a unique row_no.
    return (
        KeyedTable(spark, path, ["review_id"])
        .read()
        .withColumn("row_no", F.col("review_id"))
        .select(schema.names)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    require_absent(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` before expensive text processing if its Parquet layout would leave most cores idle.

    Inputs with many files or row groups are never shuffled, and neither are very small inputs.
    """
    spark, files = df.sparkSession, input_files(df)
    if len(files) > _MAX_REPARTITION_FILES:
        return df
    sizes_by_file = [row_group_sizes(spark, unquote(uri)) for uri in files]
    total_bytes = sum(map(sum, sizes_by_file))
    num_cores = spark.sparkContext.defaultParallelism
    if total_bytes < _MIN_REPARTITION_BYTES:
        return df
    max_task_bytes = max(
        size
        for group_sizes in sizes_by_file
        for size in (*group_sizes, min(sum(group_sizes), _MIN_SPLIT_BYTES))
    )
    return (
        df.repartition(num_cores, *keys)
        if max_task_bytes > 2 * total_bytes / num_cores
        else df
    )
