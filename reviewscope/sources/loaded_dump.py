"""Storage for the typed reviews and quarantined records loaded from raw CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.schemas import RECORD, REVIEW
from reviewscope.sources.commits import CommitStore
from reviewscope.sources.csv_records import BROKEN, FULL, HEADER
from reviewscope.sources.files import has_glob_match

_LINEAGE_COLUMNS = ["file_no", "file_path", "record_no"]


def is_loaded_dump(spark: SparkSession, path: str) -> bool:
    return has_glob_match(spark, path, "load-*/_SUCCESS")


class LoadedDump:
    """The records from all committed loads.

    Each load is a single Parquet write, partitioned by record kind. Reviews, quarantined records and the list of
    loaded files therefore become visible atomically, and an interrupted load affects none of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = CommitStore(spark, path)

    def add(self, records: DataFrame) -> None:
        """Append parsed records as a new load."""
        self._loads.write(
            f"load-{len(self._loads.finished()):08d}",
            records.drop("fields"),
            partition_by=["kind"],
        )

    def files(self) -> DataFrame | None:
        """Return the ``file_no`` of every loaded file, or None before the first load."""
        return (
            self._records().select("file_no").distinct()
            if self._loads.finished()
            else None
        )

    def reviews(self) -> DataFrame:
        return (
            self._records()
            .filter(F.col("kind") == FULL)
            .select(*REVIEW.names, *_LINEAGE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        return (
            self._records()
            .filter(F.col("kind") == BROKEN)
            .select(*_LINEAGE_COLUMNS, "record")
        )

    def report(self) -> DataFrame:
        """Return one row per loaded file, with its load statistics and its ignored and missing columns."""
        kind, review = F.col("kind"), F.col("review")
        is_loaded = kind == FULL
        return (
            self._records()
            .groupBy("file_no", "file_path")
            .agg(
                F.count_if(kind == HEADER).alias("headers"),
                F.count_if(kind == BROKEN).alias("quarantined"),
                F.count_if(is_loaded).alias("loaded"),
                F.count_if(is_loaded & (F.col("unreadable_values") > 0)).alias(
                    "with_unreadable"
                ),
                F.count_if(
                    is_loaded & (review.contains("\n") | review.contains("\r"))
                ).alias("multi_line"),
                F.coalesce(F.sum(F.when(is_loaded, F.length(review))), F.lit(0)).alias(
                    "review_chars"
                ),
                F.max("ignored_columns").alias("ignored_columns"),
                F.max("absent_columns").alias("absent_columns"),
            )
        )

    def _records(self) -> DataFrame:
        folders = self._loads.finished().values()
        if not folders:
            raise FileNotFoundError(f"Nothing has been loaded into {self._loads.path}")
        return reduce(
            DataFrame.unionByName,
            [self._spark.read.schema(RECORD).parquet(folder) for folder in folders],
        )
