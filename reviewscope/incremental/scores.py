"""Per-app score statistics and top-N lists that are updated incrementally as reviews are added and edited."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.score import round_score_for_ranking
from reviewscope.incremental.versions import DerivedTable, ReviewVersions
from reviewscope.operators.ranking import top_rows
from reviewscope.operators.scoring import app_stats, with_score
from reviewscope.session import checkpoint
from reviewscope.sources.keyed_table import KeyedTable

_SCORE_COLUMNS = ["app_id", "review_score"]


class _AppScoreTable(DerivedTable):
    def __init__(
        self, spark: SparkSession, path: str, more_columns: Sequence[str] = ()
    ):
        versions = ReviewVersions(
            spark,
            f"{path}/versions",
            [*_SCORE_COLUMNS, *more_columns],
            remembered=_SCORE_COLUMNS,
        )
        super().__init__(versions, KeyedTable(spark, f"{path}/apps", ["app_id"]))

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return with_score(batch_df)


class AppScoreStats(_AppScoreTable):
    """Maintains each app's review count, mean score and maximum score.

    Each batch adds its new scores to the stored aggregates and retracts the replaced ones. An app is fully
    recomputed only if its maximum score was retracted. This finds the new maximum and avoids the precision
    loss of subtracting a score much larger than the remaining sum. Review versions with a null score
    are ignored.
    """

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).drop("score_sum")

    def _start(self, reviews_df: DataFrame) -> None:
        self.table.replace(app_stats(reviews_df), 0)

    def _follow(self, changes_df: DataFrame, version: int) -> None:
        existing_df = self.table.read(version - 1).selectExpr(
            "app_id",
            "total_reviews AS n",
            "score_sum AS amount",
            "app_max_score AS top",
            "false AS changed",
        )
        added_df = changes_df.filter("review_score IS NOT NULL").selectExpr(
            "app_id", "1", "review_score", "review_score", "true"
        )
        retracted_df = changes_df.filter(
            "replaced.review_score IS NOT NULL"
        ).selectExpr(
            "replaced.app_id",
            "-1",
            "-replaced.review_score",
            "replaced.review_score",
            "true",
        )
        adjusted_df = checkpoint(
            existing_df.union(added_df)
            .union(retracted_df)
            .groupBy("app_id")
            .agg(
                F.expr("sum(n) AS total_reviews"),
                F.expr("sum(amount) AS score_sum"),
                F.expr("try_divide(sum(amount), sum(n)) AS app_avg_score"),
                F.expr("max(top) AS app_max_score"),
                F.expr("max(top) <=> max(top) FILTER (WHERE n < 0) AS lost_top"),
                F.expr("any(changed) AS changed"),
            )
            .filter("changed")
        )
        stale_apps_df = adjusted_df.filter("lost_top").select("app_id")
        # Add a null-score row per stale app so that apps with no remaining reviews get a count of 0.
        remaining_df = self.versions.table.read(version, only=stale_apps_df).select(
            _SCORE_COLUMNS
        )
        recomputed_df = app_stats(
            remaining_df.unionByName(stale_apps_df, allowMissingColumns=True)
        )
        updates_df = (
            adjusted_df.filter("NOT lost_top")
            .select(recomputed_df.columns)
            .union(recomputed_df)
        )
        self.table.upsert(updates_df, version, delete_when=F.col("total_reviews") == 0)


class BestReviews(_AppScoreTable):
    """Maintains each app's top ``n`` reviews by score.

    Each batch is ranked together with the stored top-N lists. An app's other reviews are rescanned only
    when a listed review is edited, since one that had dropped out may now qualify again.
    """

    _ENTRY = ("review_id", "update_id", "review_score")

    def __init__(self, spark: SparkSession, path: str, n: int = 10):
        super().__init__(spark, path)
        self._n = n

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).select("app_id", F.inline("hits"))

    def _start(self, reviews_df: DataFrame) -> None:
        self.table.replace(self._lists(reviews_df), 0)

    def _follow(self, changes_df: DataFrame, version: int) -> None:
        affected_apps_df = (
            changes_df.selectExpr("explode(array(app_id, replaced.app_id)) AS app_id")
            .dropna()
            .distinct()
        )
        previous_top_df = self.table.read(version - 1, only=affected_apps_df).select(
            "app_id", F.inline("hits")
        )
        stale_apps_df = checkpoint(
            previous_top_df.join(changes_df, "review_id", "left_semi")
            .select("app_id")
            .distinct()
        )

        entry_cols = ["app_id", *self._ENTRY]
        candidates_df = (
            previous_top_df.select(entry_cols)
            .union(changes_df.select(entry_cols))
            .join(stale_apps_df, "app_id", "left_anti")
        )
        candidates_df = candidates_df.union(
            self.versions.table.read(version, only=stale_apps_df).select(entry_cols)
        )
        updates_df = affected_apps_df.join(self._lists(candidates_df), "app_id", "left")
        self.table.upsert(updates_df, version, delete_when=F.isnull("hits"))

    def _lists(self, reviews_df: DataFrame) -> DataFrame:
        order_by = [round_score_for_ranking("review_score").desc(), "review_id"]
        top_df = top_rows(
            reviews_df.filter("app_id IS NOT NULL"),
            ["app_id"],
            order_by,
            self._n,
            "hit_rank",
        )
        return top_df.groupBy("app_id").agg(
            F.collect_list(F.struct("hit_rank", *self._ENTRY)).alias("hits")
        )
