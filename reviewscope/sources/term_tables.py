"""Precomputed index tables that let term queries and searches run without reading document text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.terms import (
    tokenize_documents,
    count_terms_by_group,
    postings,
)
from reviewscope.schemas import DOCUMENT_ORDER
from reviewscope.session import checkpoint
from reviewscope.sources.files import exists, require_absent


class TermTables:
    """Three Parquet tables in one directory, each range-partitioned by its lookup key.

    ``documents`` has each document's lookup fields and ``length`` in terms, ``postings`` has one row per
    term and document, and ``cluster_counts`` has the per-cluster output of ``count_terms_by_group``.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not exists(spark, f"{path}/documents/_SUCCESS"):
            raise FileNotFoundError(f"No finished term tables are in {path}")
        self.documents = spark.read.parquet(f"{path}/documents")
        self.postings = spark.read.parquet(f"{path}/postings")
        self.cluster_counts = spark.read.parquet(f"{path}/cluster_counts")

    @classmethod
    def write(cls, documents: DataFrame, path: str) -> "TermTables":
        """Tokenize ``documents`` once and write the tables to a new directory."""
        require_absent(documents.sparkSession, path)
        tokenized = checkpoint(
            tokenize_documents(
                documents, "review_id", "app_id", "review_score", "cluster_id"
            )
        )
        postings(tokenized).write.parquet(f"{path}/postings")
        _range_partition_and_sort(
            count_terms_by_group(tokenized, "cluster_id"), "cluster_id", "term"
        ).write.parquet(f"{path}/cluster_counts")
        doc_lengths = tokenized.withColumn("length", F.size("terms")).drop("terms")
        writer = _range_partition_and_sort(
            doc_lengths, *DOCUMENT_ORDER, "review_id"
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{path}/documents"
        )
        return cls(documents.sparkSession, path)


def _range_partition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
