"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reviewscope.functions.selection import is_cluster_candidate
from reviewscope.operators.centres import Centres
from reviewscope.operators.embedding import Vocabulary
from reviewscope.sources.tables import read_table, spread


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed dump, partitioned for parallel text processing."""
    return spread(read_table(spark, data_dir, "reviews"), "row_no")


def read_index_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search index, partitioned for parallel text processing."""
    return spread(read_table(spark, data_dir, "indexed_reviews"), "review_id")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_texts(spark, data_dir).filter(is_cluster_candidate())


def pretrained(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary(read_table(spark, data_dir, "word_vectors"))


def start_centres(spark: SparkSession, data_dir: str) -> Centres:
    return Centres.of(read_table(spark, data_dir, "start_centres"))
