"""A table of the latest version of each review, and the base class for tables derived from it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.ranking import max_row_per_key
from reviewscope.result import build_sum_aggregates
from reviewscope.schemas import VERSION_ORDER
from reviewscope.sources.keyed_table import KeyedTable


class ReviewVersions:
    """A table keyed by ``review_id`` in which an older record never overwrites a newer one.

    Each row stores selected columns of its previous version in the ``replaced`` struct, which is
    null for a new review. The rows written by a merge therefore form a complete changelog for it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        remembered: Sequence[str] = (),
    ):
        self.table = KeyedTable(spark, path, ["review_id"])
        self._columns = list(dict.fromkeys(["review_id", *VERSION_ORDER, *columns]))
        self._remembered = list(
            dict.fromkeys([*VERSION_ORDER, "first_version", *remembered])
        )

    def merge(self, batch_df: DataFrame) -> int:
        """Upsert a batch of dump or crawl records and return the number with a null ``review_id``.

        The merged reviews are unaffected by record order, batching or duplicates.
        """
        version = self.table.version + 1
        missing_cols = {
            name: F.lit(None).cast("bigint")
            for name in VERSION_ORDER
            if name not in batch_df.columns
        }
        candidates_df = batch_df.withColumns(missing_cols).select(
            *self._columns, F.lit(None).cast("int").alias("first_version")
        )
        if version > 0:
            existing_df = self.table.read(only=batch_df.select("review_id").distinct())
            candidates_df = candidates_df.union(
                existing_df.select(candidates_df.columns)
            )

        # Only existing rows have a first_version, so they take precedence over redelivered duplicates.
        is_existing = F.isnotnull("first_version")
        observation = Observation()
        latest_df = max_row_per_key(
            candidates_df,
            ["review_id"],
            [*VERSION_ORDER, "first_version"],
            F.max(F.when(is_existing, F.struct(self._remembered))).alias("replaced"),
            F.count_if(F.isnull("review_id")).alias("_without_id"),
        ).observe(observation, *build_sum_aggregates(without_id="_without_id"))
        first_version = F.coalesce("replaced.first_version", F.lit(version)).alias(
            "first_version"
        )
        changes_df = latest_df.filter(F.isnotnull("review_id") & ~is_existing)
        self.table.upsert(
            changes_df.select(*self._columns, first_version, "replaced"), version
        )
        return observation.get["without_id"]


class DerivedTable(ABC):
    """A materialised table kept in sync with the latest review versions.

    It uses the same version numbers as the reviews table, so the next run can detect and apply any
    versions that an interrupted run left unprocessed.
    """

    def __init__(self, versions: ReviewVersions, table: KeyedTable):
        self.versions = versions
        self.table = table

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a batch of dump or crawl records idempotently."""
        self.versions.merge(self._prepare(batch_df))
        for version in range(self.table.version + 1, self.versions.table.version + 1):
            changes_df = self.versions.table.written_at(version)
            if version == 0:
                self._start(changes_df)
            else:
                self._follow(changes_df, version)

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    @abstractmethod
    def _start(self, reviews_df: DataFrame) -> None:
        """Write version 0 from the initial batch of reviews."""

    @abstractmethod
    def _follow(self, changes_df: DataFrame, version: int) -> None:
        """Write ``version`` by applying the changed reviews to the previous version."""
