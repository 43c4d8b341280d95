"""Profiles and relevancy scores that are updated incrementally as reviews are added and edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.profile import PROFILE_INPUTS
from reviewscope.incremental.versions import DerivedTable, ReviewVersions
from reviewscope.operators.joins import broadcast_if_small, null_safe_join
from reviewscope.operators.profiles import (
    BOUNDED_COLUMNS,
    rate,
    signal_bounds,
    with_profile_mean,
)
from reviewscope.session import checkpoint
from reviewscope.sources.keyed_table import KeyedTable

_RATING_COLUMNS = ["review_id", "profile", "relevancy"]


class RatedReviews(DerivedTable):
    """Maintains each review's profile and relevancy.

    Each batch rates its own reviews and all reviews of apps whose min or max bounds changed. Profile
    means change with every batch, so they are added at read time instead of being stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        versions = ReviewVersions(
            spark, f"{path}/versions", PROFILE_INPUTS, remembered=BOUNDED_COLUMNS
        )
        super().__init__(versions, KeyedTable(spark, f"{path}/ratings", ["review_id"]))
        self._bounds = KeyedTable(spark, f"{path}/bounds", ["app_name"])

    def read(self, version: int | None = None) -> DataFrame:
        return with_profile_mean(self.table.read(version))

    def _start(self, reviews_df: DataFrame) -> None:
        self._bounds.replace(signal_bounds(reviews_df), 0)
        self.table.replace(
            rate(reviews_df, self._bounds.read(0)).select(_RATING_COLUMNS), 0
        )

    def _follow(self, changes_df: DataFrame, version: int) -> None:
        self._bounds.upsert(
            self._new_bounds(changes_df, version),
            version,
            delete_when=F.col("total_reviews") == 0,
        )
        bounds_df = self._bounds.written_at(version)
        join_keys = [name for name in bounds_df.columns if name != "total_reviews"]
        changed_apps_df = broadcast_if_small(
            null_safe_join(
                bounds_df, self._bounds.read(version - 1), join_keys, "left_anti"
            ).select("app_name")
        )
        affected_reviews_df = self.versions.table.read(
            version, only=changed_apps_df
        ).unionByName(
            null_safe_join(changes_df, changed_apps_df, ["app_name"], "left_anti")
        )
        self.table.upsert(
            rate(affected_reviews_df, bounds_df).select(_RATING_COLUMNS), version
        )

    def _new_bounds(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Widen the stored bounds with the batch. Only apps that may have lost a min or max are fully recomputed."""
        added_df = signal_bounds(changes_df).withColumn("sign", F.lit(1))
        retracted_df = signal_bounds(
            changes_df.filter("replaced IS NOT NULL").select("replaced.*")
        )
        retracted_df = retracted_df.withColumns(
            {"total_reviews": -F.col("total_reviews"), "sign": F.lit(-1)}
        )
        combined_df = (
            self._bounds.read(version - 1)
            .withColumn("sign", F.lit(0))
            .union(added_df)
            .union(retracted_df)
        )

        # Each bound column's name starts with its aggregate function, min or max.
        bound_exprs = {name: f"{name[:3]}({name})" for name in added_df.columns[2:-1]}
        is_bound_retracted = " OR ".join(
            f"{bound} FILTER (WHERE sign < 0) = {bound} AND NOT {bound} FILTER (WHERE sign > 0) <=> {bound}"
            for bound in bound_exprs.values()
        )
        app_bounds_df = combined_df.groupBy("app_name").agg(
            F.sum("total_reviews").alias("total_reviews"),
            *(F.expr(bound).alias(name) for name, bound in bound_exprs.items()),
            F.expr(
                f"({is_bound_retracted}) IS TRUE AND sum(total_reviews) > 0 AS stale"
            ),
            F.expr("any(sign <> 0) AS touched"),
        )
        app_bounds_df = checkpoint(app_bounds_df.filter("touched"))
        recomputed_df = signal_bounds(
            self.versions.table.read(
                version, only=app_bounds_df.filter("stale").select("app_name")
            )
        )
        return (
            app_bounds_df.filter("NOT stale")
            .select(recomputed_df.columns)
            .union(recomputed_df)
        )
