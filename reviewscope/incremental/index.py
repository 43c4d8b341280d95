"""A search index that is updated incrementally as reviews are added and edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.score import score
from reviewscope.functions.selection import (
    is_cluster_candidate,
    is_english,
    is_not_cluster_candidate,
)
from reviewscope.functions.text import single_line
from reviewscope.incremental.scores import AppScoreStats
from reviewscope.operators.centres import Centres
from reviewscope.operators.embedding import Vocabulary
from reviewscope.operators.joins import join_group_columns
from reviewscope.schemas import DOCUMENT, DOCUMENT_ORDER
from reviewscope.sources.keyed_table import KeyedTable


class IncrementalSearchIndex(AppScoreStats):
    """Search index with one document per review whose current version is English and recommends its app.

    The document is deleted if an edit breaks either condition. App statistics cover all current English versions. They
    are stored once per app and joined at read time, so a new review never rewrites all of its app's documents.
    """

    def __init__(
        self, spark: SparkSession, path: str, vocabulary: Vocabulary, centres: Centres
    ):
        super().__init__(
            spark, path, more_columns=["language", "recommended", "review"]
        )
        self._documents = KeyedTable(
            spark, f"{path}/documents", ["review_id"], sort_by=DOCUMENT_ORDER
        )
        self._vocabulary = vocabulary
        self._centres = centres

    def read(self, version: int | None = None) -> DataFrame:
        version = self.table.version if version is None else version
        documents_df = join_group_columns(
            self._documents.read(version),
            super().read(version),
            ["app_id"],
            weight="total_reviews",
        )
        return documents_df.select(DOCUMENT.names)

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        text_col = F.when(is_cluster_candidate(), F.col("review"))
        return batch_df.withColumns(
            {"review_score": F.when(is_english(), score()), "review": text_col}
        )

    def _start(self, reviews_df: DataFrame) -> None:
        self._documents.replace(self._published(reviews_df), 0)
        super()._start(reviews_df)

    def _follow(self, changes_df: DataFrame, version: int) -> None:
        deletes_df = changes_df.filter(
            F.isnotnull("replaced") & is_not_cluster_candidate()
        )
        documents_df = self._published(changes_df).unionByName(
            deletes_df.select("review_id"), allowMissingColumns=True
        )
        self._documents.upsert(
            documents_df, version, delete_when=F.isnull("cluster_id")
        )
        super()._follow(changes_df, version)

    def _published(self, reviews_df: DataFrame) -> DataFrame:
        clustered_df = self._centres.assign(
            self._vocabulary.embed(reviews_df.filter(is_cluster_candidate()), "review")
        )
        text_col = single_line("review").alias("review_text")
        cluster_col = F.col("centre_id").alias("cluster_id")
        return clustered_df.select(
            "review_id", text_col, "app_id", "review_score", cluster_col
        )
