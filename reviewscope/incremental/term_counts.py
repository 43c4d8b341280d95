"""Per-cluster term counts for the term queries, updated incrementally as documents are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.joins import make_semi_join_filter
from reviewscope.operators.terms import term_counts, explode_terms
from reviewscope.sources.commits import CommitStore
from reviewscope.sources.keyed_table import KeyedTable

_KEY_COLUMNS = ["cluster_id", "term"]


class ClusterTermCounts:
    """Maintains the document frequency of each term per cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/counts", _KEY_COLUMNS)
        self._differences = CommitStore(spark, f"{path}/differences")

    def start(self, documents_df: DataFrame) -> None:
        """Initialise the counts from the current index as release 0. Does nothing if already initialised."""
        if self.table.version < 0:
            self.table.replace(term_counts(documents_df, "cluster_id"), 0)

    def apply(
        self, release: int, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Update the counts for a ``release`` that upserts the documents in ``new_df`` into ``existing_df``.

        Releases are numbered from 1, and applying one is idempotent. Only new and replaced documents
        are analysed. Returns the counts that changed, as ``old_count`` and ``new_count``.
        """
        if not 0 < release <= self.table.version + 1:
            raise ValueError(
                f"Release {release} cannot follow release {self.table.version}"
            )
        diff_df = self._differences.reuse_or_write(
            str(release), lambda: self._compare(release, existing_df, new_df)
        )
        if self.table.version < release:
            counts_df = diff_df.select(
                *_KEY_COLUMNS, F.col("new_count").alias("doc_count")
            )
            self.table.upsert(counts_df, release, delete_when=F.col("doc_count") == 0)
        return diff_df

    def follow(self, index: KeyedTable) -> None:
        """Apply each pending index version as a release, or recompute all counts if the index was overwritten."""
        pending_releases = range(self.table.version + 1, index.version + 1)
        if all(map(index.is_upsert, pending_releases)):
            for release in pending_releases:
                self.apply(release, index.read(release - 1), index.written_at(release))
        else:
            self.table.replace(
                term_counts(index.read(pending_releases[-1]), "cluster_id"),
                pending_releases[-1],
            )

    def _compare(
        self, release: int, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        replaced_df = make_semi_join_filter(new_df.select("review_id"))(existing_df)
        signed_df = new_df.selectExpr("cluster_id", "review_text", "1 AS sign").union(
            replaced_df.selectExpr("cluster_id", "review_text", "-1")
        )
        deltas_df = (
            explode_terms(signed_df, "cluster_id", "sign")
            .groupBy(_KEY_COLUMNS)
            .agg(F.sum("sign").alias("shift"))
        )
        return (
            deltas_df.filter("shift <> 0")
            .join(self.table.read(release - 1), _KEY_COLUMNS, "left")
            .selectExpr(
                *_KEY_COLUMNS,
                "coalesce(doc_count, 0) AS old_count",
                "coalesce(doc_count, 0) + shift AS new_count",
            )
        )
