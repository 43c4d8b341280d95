"""Read a raw dump: a set of CSV files, or a Parquet archive with one row per file.

Quoted records may span lines, and headers and malformed records may appear anywhere.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.operators.joins import broadcast_if_small, join_group_columns
from reviewscope.operators.sampling import take_first_rows
from reviewscope.schemas import FILE_ARCHIVE, REVIEW, UPDATE
from reviewscope.session import checkpoint
from reviewscope.sources.csv_cutting import (
    extract_first_record,
    split_files_into_records,
    merge_lines_into_records,
)
from reviewscope.sources.csv_records import FULL, parse_records, resolve_header_columns
from reviewscope.sources.files import is_parquet
from reviewscope.sources.keyed_table import is_keyed_table
from reviewscope.sources.loaded_dump import LoadedDump, is_loaded_dump
from reviewscope.sources.tables import read_stored_table, spread

WHOLE_FILE_BYTES = 64 << 20


def read_records(
    spark: SparkSession,
    path: str,
    skip_files: DataFrame | None = None,
    spellings: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read every record of a dump with its ``kind`` and typed review columns; see ``parse_records``.

    ``file_no`` and ``record_no`` identify a record. For standalone CSV files, ``file_no`` is a hash of
    ``file_path``, so it is stable when other files are added. Files whose ``file_no`` is in ``skip_files``
    are not parsed. ``spellings`` maps header aliases to column names; if it is given, even empty, each
    file's columns are resolved from its header. Standalone files larger than ``whole_file_bytes`` are
    split across tasks, which yields the same records.
    """
    skipped_files = None if skip_files is None else broadcast_if_small(skip_files)

    def exclude_skipped(df: DataFrame) -> DataFrame:
        return (
            df
            if skipped_files is None
            else df.join(skipped_files, "file_no", "left_anti")
        )

    def select_with_file_metadata(df: DataFrame, *columns: Column) -> DataFrame:
        return exclude_skipped(
            df.select(
                F.xxhash64("_metadata.file_path").alias("file_no"),
                "_metadata.file_path",
                *columns,
            )
        )

    def extract_records(files: DataFrame) -> DataFrame:
        return split_files_into_records(
            resolve_header_columns(files, extract_first_record("content"), spellings)
        )

    if is_parquet(spark, path):
        files = (
            spark.read.schema(FILE_ARCHIVE)
            .parquet(path)
            .withColumn("file_path", F.lit(None).cast("string"))
        )
        return parse_records(
            spread(extract_records(exclude_skipped(files)), "file_no", "record_no"),
            spellings is not None,
        )

    file_size = F.col("_metadata.file_size")
    value = F.col("value")
    records = extract_records(
        select_with_file_metadata(
            spark.read.text(path, wholetext=True).filter(file_size <= whole_file_bytes),
            value.alias("content"),
        )
    )
    large_file_lines = spark.read.text(path, lineSep="\n").filter(
        file_size > whole_file_bytes
    )
    if not large_file_lines.isEmpty():
        large_file_records = merge_lines_into_records(
            select_with_file_metadata(
                large_file_lines,
                F.col("_metadata.file_block_start").alias("split"),
                value,
            )
        )
        first_record = F.expr(
            "coalesce(min_by(record, record_no) FILTER (WHERE record <> ''), '') AS first"
        )
        headers = large_file_records.groupBy("file_no", "file_path").agg(
            first_record, F.count("*").alias("records")
        )
        headers = resolve_header_columns(headers, F.col("first"), spellings).drop(
            "file_path", "first"
        )
        records = records.unionByName(
            join_group_columns(
                large_file_records, headers, ["file_no"], weight="records"
            ).drop("records")
        )
    return parse_records(records, spellings is not None)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump's full records as typed reviews, with their ``file_no`` and ``record_no``."""
    return (
        read_records(spark, path)
        .filter(F.col("kind") == FULL)
        .select("file_no", "record_no", *REVIEW.names)
    )


def read_reviews(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Read typed reviews from a raw dump, a loaded dump, a merged table or plain Parquet.

    If ``limit`` is set, return the first ``limit`` rows by ``row_no``. A merged table combines several dumps and
    crawls, so its ``review_id`` is used as ``row_no``.
    """
    typed_df = _read_typed(spark, path, [REVIEW])
    reviews = (
        read_dump(spark, path).select(REVIEW.names) if typed_df is None else typed_df
    )
    if limit:
        return take_first_rows(
            checkpoint(reviews) if typed_df is None else typed_df, "row_no", limit
        ).drop("place")
    return reviews if typed_df is None else spread(typed_df, "row_no")


def read_review_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read review updates from a Parquet table of crawls, or reviews from any source ``read_reviews`` supports."""
    typed_df = _read_typed(spark, path, [UPDATE, REVIEW])
    return read_dump(spark, path) if typed_df is None else typed_df


def _read_typed(
    spark: SparkSession, path: str, schemas: Sequence[StructType]
) -> DataFrame | None:
    """Read ``path`` if its data is already typed, or return None for a raw dump.

    Plain Parquet is read with the first of ``schemas`` whose columns are all present.
    """
    if is_loaded_dump(spark, path):
        return LoadedDump(spark, path).reviews().select(REVIEW.names)
    if is_keyed_table(spark, path):
        return read_stored_table(spark, path, REVIEW)
    if not is_parquet(spark, path):
        return None
    columns = set(spark.read.parquet(path).columns)
    if columns >= set(FILE_ARCHIVE.names):
        return None
    for schema in schemas:
        if columns >= set(schema.names):
            return spark.read.schema(schema).parquet(path)
    raise ValueError(
        f"Cannot read the input: {path} holds neither reviews nor CSV files"
    )
