"""Helpers to read corpus tables, materialise intermediate tables and join results back to input rows."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.joins import broadcast_if_small
from reviewscope.session import new_scratch_path
from reviewscope.sources.tables import spread, table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from ``data_dir``.

    Rows are large, so this lowers the session's Arrow batch limit from 64 MB to 4 MB unless one is already set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    return spread(spark.read.parquet(table_path(data_dir, name)), _ID_COLUMNS[name])


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, name: str, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialise`` and compute the named ``aggregates`` in the same pass."""
    observation = Observation()
    return materialise(df.observe(observation, *aggregates), name), observation.get


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_and_join(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack ``df`` into a ``row`` struct to avoid column name collisions, then join ``lookup`` on its ``key`` column.

    ``df`` is shuffled only if ``lookup`` is too large to broadcast.
    """
    return df.select(F.struct("*").alias("row"), join_key.alias("key")).join(
        broadcast_if_small(lookup), "key", how
    )


def unpack_row(
    joined: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_cols``, replacing any existing columns with the same name."""
    extra_cols = dict(extra_cols or {})
    row_cols = [
        extra_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in joined.schema["row"].dataType.names
    ]
    return joined.select(
        *row_cols, *(value.alias(name) for name, value in extra_cols.items())
    )


def hash_columns(*names: str) -> Column:
    """Return a 64-bit hash of the given columns that distinguishes nulls from non-null values."""
    return F.xxhash64(
        *(part for name in names for part in (F.col(name), F.isnull(name)))
    )


def deduplicate_documents(docs: DataFrame, *key_cols: str) -> DataFrame:
    """Deterministically deduplicate rows on ``doc_id`` and ``key_cols``.

    Only rows with duplicate ids are compared, so a table with unique ids needs just one scan of the id column.
    """
    ids = (
        docs.groupBy(hash_columns("doc_id").alias("key"))
        .count()
        .filter("count > 1")
        .select("key")
    )
    duplicate_ids, metrics = materialise_with_metrics(
        ids, "repeated-ids", F.count("*").alias("ids")
    )
    if not metrics["ids"]:
        return docs
    candidates = pack_and_join(docs, hash_columns("doc_id"), duplicate_ids, "left_semi")
    dedup_key = hash_columns(*(f"row.{name}" for name in ("doc_id", *key_cols)))
    deduped = candidates.groupBy(dedup_key).agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return unpack_row(
        pack_and_join(docs, hash_columns("doc_id"), duplicate_ids, "left_anti")
    ).union(unpack_row(deduped))
