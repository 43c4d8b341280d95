"""Restartable end-to-end pipeline that cleans, scores, clusters and publishes reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_cluster_candidate, is_english
from reviewscope.functions.text import single_line
from reviewscope.jobs.publish import open_index
from reviewscope.operators.clustering import cluster_reviews
from reviewscope.operators.embedding import Vocabulary
from reviewscope.operators.ranking import max_row_per_key
from reviewscope.operators.scoring import with_app_stats, with_score
from reviewscope.result import JobResult, finished, count_table_rows
from reviewscope.schemas import DOCUMENT, SCORED
from reviewscope.sources.commits import CommitStore
from reviewscope.sources.dump import read_dump
from reviewscope.sources.files import fingerprint
from reviewscope.sources.vectors import read_word_vectors

_RECORD_KEY = ["file_no", "record_no"]
# Deduplication order: for each review, the record that sorts highest on these columns is published.
_PRECEDENCE = ["row_no", "review_score", "app_id", "review_text"]


def run_all(
    spark: SparkSession,
    dump_path: str,
    vectors_path: str,
    work_path: str,
    index_path: str,
) -> JobResult:
    """Run the full pipeline on a raw dump and overwrite the search table.

    Each stage persists its output under ``work_path``. A rerun on the same inputs reuses the completed
    stages and recomputes the rest. If the inputs have changed, all stages run again.
    """
    word_vectors = read_word_vectors(spark, vectors_path)
    stage_store = CommitStore(
        spark, f"{work_path}/{fingerprint(spark, dump_path, vectors_path)}"
    )
    reused_stages = list(stage_store.finished())
    cleaned = stage_store.reuse_or_write(
        "cleaned", lambda: _clean_reviews(read_dump(spark, dump_path))
    )
    scored = stage_store.reuse_or_write("scored", lambda: _score_reviews(cleaned))
    clusters = stage_store.reuse_or_write(
        "clustered", lambda: _cluster(cleaned, word_vectors)
    )
    index = open_index(spark, index_path)
    index.replace(_documents(scored, clusters))

    published = index.read()
    row_counts = count_table_rows(
        cleaned=cleaned, scored=scored, clustered=clusters, published=published
    )
    return finished("run-all", published, **row_counts, reused_stages=reused_stages)


def _clean_reviews(records: DataFrame) -> DataFrame:
    # Removing a line break concatenates two words, so keep the original text for clustering if cleaning changed it.
    clean_text = single_line("review")
    return records.filter(is_english()).withColumns(
        {"review": clean_text, "original_review": F.nullif(F.col("review"), clean_text)}
    )


def _score_reviews(cleaned: DataFrame) -> DataFrame:
    scored = with_app_stats(with_score(cleaned)).withColumnRenamed(
        "review", "review_text"
    )
    return scored.select(*_RECORD_KEY, "row_no", "recommended", *SCORED.names)


def _cluster(cleaned: DataFrame, word_vectors: DataFrame) -> DataFrame:
    candidates = cleaned.filter(is_cluster_candidate()).withColumn(
        "review", F.coalesce("original_review", "review")
    )
    return cluster_reviews(
        candidates, Vocabulary(word_vectors), [*_RECORD_KEY, "review_id"]
    ).rows


def _documents(scored: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one document per review from its highest-precedence record.

    The cluster comes from the review's highest-precedence ``recommended`` record. Reviews without such a
    cluster are dropped.
    """
    records = scored.filter("review_id IS NOT NULL").join(
        clusters.drop("review_id"), _RECORD_KEY, "left"
    )
    cluster_label = F.max_by(
        "cluster_id", F.when(F.col("recommended"), F.struct(*_PRECEDENCE))
    )
    deduplicated = max_row_per_key(
        records, ["review_id"], _PRECEDENCE, cluster_label.alias("label")
    )
    return (
        deduplicated.filter("label IS NOT NULL")
        .withColumn("cluster_id", F.col("label"))
        .to(DOCUMENT)
    )
