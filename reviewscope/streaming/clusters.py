"""Streaming cluster assignment and online k-means for reviews."""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_cluster_candidate
from reviewscope.functions.vectors import to_matrix, to_vectors
from reviewscope.operators.centres import Centres, collect_model
from reviewscope.operators.embedding import Vocabulary
from reviewscope.schemas import ASSIGNMENT
from reviewscope.session import checkpoint_with_metrics
from reviewscope.sources.keyed_table import KeyedTable
from reviewscope.streaming.live_table import LiveTable, deduplicate_deliveries

DEFAULT_STEP = timedelta(days=4)


def assign_clusters(
    updates: DataFrame, vocabulary: Vocabulary, centres: Centres, path: str
) -> LiveTable:
    """Assign each delivery of a positive English review to the nearest of the fixed ``centres`` and append it.

    Deliveries are deduplicated against the target table, so the stream is stateless.
    """
    table = KeyedTable(updates.sparkSession, f"{path}/table", ["update_id"])

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(table.keys)
        if table.version >= 0:
            new_df = new_df.join(
                table.read(only=batch_df.select(table.keys).distinct()),
                table.keys,
                "left_anti",
            )
        table.upsert(
            centres.assign(vocabulary.embed(new_df, "review")).select(ASSIGNMENT.names),
            batch_id,
        )

    writer = _select_candidates(updates, "review_id").writeStream.foreachBatch(
        append_batch
    )
    return LiveTable(updates.sparkSession, path, writer, table.read)


def adapt_centres(
    updates: DataFrame,
    vocabulary: Vocabulary,
    start: Centres,
    path: str,
    half_life: timedelta = timedelta(days=7),
    step: timedelta = DEFAULT_STEP,
) -> LiveTable:
    """Update the cluster centres from incoming reviews using streaming k-means with exponential decay.

    A centre is the weighted mean of the reviews assigned to it, and a review's weight halves with every
    ``half_life`` of crawl time. Reviews are assigned using a snapshot of the centres from the start of their ``step``
    of crawl time. A late review is included in the current step with its weight already decayed. If the steps arrive
    in order, the result is therefore independent of batch size and timing. The table stores each centre, its decayed
    ``weight`` at the latest crawl time ``as_of`` (epoch seconds), and its cumulative number of ``members``.
    """
    spark = updates.sparkSession
    models = KeyedTable(spark, f"{path}/table", ["centre_id"])
    if models.version < 0:
        k = len(start.ids)
        models.replace(
            _FadingModel(
                start, start.points, np.zeros(k), np.zeros(k, np.int64)
            ).to_rows(spark),
            0,
        )

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        embedded = vocabulary.embed(batch_df, "review").withColumn(
            "step", crawl_interval_index(step)
        )
        embedded, metrics = checkpoint_with_metrics(
            embedded.selectExpr("vector", "step", "double(fetched_at) AS time"),
            F.collect_set("step").alias("steps"),
        )
        model = _FadingModel.of(models.read(batch_id))
        for step_index in sorted(metrics["steps"]):
            if step_index > model.as_of // step.total_seconds():
                model.assigning = Centres(model.assigning.ids, model.points)
            model.take_in(
                embedded.filter(F.col("step") == step_index), half_life.total_seconds()
            )
        models.replace(model.to_rows(spark), batch_id + 1)

    writer = deduplicate_deliveries(
        _select_candidates(updates, "fetched_at")
    ).writeStream.foreachBatch(update_model)
    return LiveTable(spark, path, writer, lambda: models.read().drop("assigning"))


def crawl_interval_index(step: timedelta = DEFAULT_STEP) -> Column:
    """Return the index of the crawl-time interval that contains each delivery."""
    return F.floor(F.col("fetched_at").cast("double") / step.total_seconds())


def _select_candidates(updates: DataFrame, *columns: str) -> DataFrame:
    return updates.filter(is_cluster_candidate()).select(
        "update_id", "review", *columns
    )


@dataclass
class _FadingModel:
    """Time-decayed k-means state: the current centres (``points``) and their start-of-step snapshot (``assigning``)."""

    assigning: Centres
    points: np.ndarray
    weights: np.ndarray
    members: np.ndarray
    as_of: float = 0.0

    @classmethod
    def of(cls, model_df: DataFrame) -> "_FadingModel":
        model = collect_model(model_df, "centre_id")
        snapshot, points = (
            to_matrix(model[name].combine_chunks()) for name in ("assigning", "centre")
        )
        weights, members = (model[name].to_numpy() for name in ("weight", "members"))
        return cls(
            Centres(model["centre_id"].to_numpy(), snapshot),
            points,
            weights,
            members,
            model["as_of"][0].as_py(),
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        stats = {
            "weight": self.weights,
            "members": self.members,
            "as_of": np.full(len(self.weights), self.as_of),
        }
        return Centres(self.assigning.ids, self.points).to_rows(
            spark, **stats, assigning=to_vectors(self.assigning.points)
        )

    def take_in(self, embedded: DataFrame, half_life: float) -> None:
        """Update the centres with new embeddings. Only one weighted sum per centre is collected to the driver."""
        now = max(self.as_of, embedded.agg(F.max("time")).first()[0])
        weighted = self.assigning.assign(embedded).withColumn(
            "weight", F.pow(0.5, (now - F.col("time")) / half_life)
        )
        sums = F.array(
            *[F.expr(f"sum(weight * vector[{i}])") for i in range(self.points.shape[1])]
        )
        points = self.points.copy()
        members = self.members.copy()
        weights = self.weights * 0.5 ** ((now - self.as_of) / half_life)
        cluster_stats = (
            weighted.groupBy("centre_id")
            .agg(F.count("*"), F.sum("weight"), sums)
            .collect()
        )
        for centre_id, count, weight, weighted_sum in cluster_stats:
            i = np.searchsorted(self.assigning.ids, centre_id)
            members[i] += count
            if weight > 0:
                points[i] = (weights[i] * points[i] + weighted_sum) / (
                    weights[i] + weight
                )
                weights[i] += weight
        self.points, self.weights, self.members, self.as_of = (
            points,
            weights,
            members,
            now,
        )
