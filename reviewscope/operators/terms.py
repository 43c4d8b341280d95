"""Term statistics over review texts. Counts are document frequencies: each document counts once per term."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_english
from reviewscope.functions.text import distinct_terms, terms
from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.ranking import max_row_per_key, top_rows
from reviewscope.result import build_sum_aggregates
from reviewscope.schemas import VERSION_ORDER
from reviewscope.session import checkpoint, checkpoint_with_metrics

# Minimum document frequency; rarer terms are not informative.
MIN_DOCUMENTS = 3
# Approximate number of term occurrences that one aggregation task holds in memory.
TERMS_PER_TASK = 1_000_000


def explode_terms(
    documents: DataFrame, *columns: str, text: str = "review_text"
) -> DataFrame:
    """Return one row per document and distinct ``term``, keeping the given ``columns``."""
    return documents.select(*columns, F.explode(distinct_terms(text)).alias("term"))


def term_counts(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the document frequency (``doc_count``) per group and ``term``."""
    return (
        explode_terms(documents, *group_cols)
        .groupBy(*group_cols, "term")
        .agg(_doc_count())
    )


def _doc_count() -> Column:
    return F.count("*").alias("doc_count")


def count_group_documents(documents: DataFrame, group_col: str) -> DataFrame:
    return documents.groupBy(group_col).agg(F.count("*").alias("group_docs"))


def _select_largest_groups(
    group_sizes: DataFrame, group_col: str, limit: int | None
) -> DataFrame:
    """Return the ``limit`` largest groups, breaking ties by ascending key, or all groups if ``limit`` is None."""
    return (
        group_sizes
        if limit is None
        else group_sizes.orderBy(F.desc("group_docs"), group_col).limit(limit)
    )


def tokenize_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Tokenize each document's text into an ordered ``terms`` array, keeping the given ``columns``."""
    return documents.select(
        *columns, F.coalesce(terms("review_text"), F.array()).alias("terms")
    )


def count_terms_by_group(tokenized_docs: DataFrame, group_col: str) -> DataFrame:
    """Compute ``term_counts`` from ``tokenize_documents`` output, plus a null-term row with each group's size."""
    terms_with_sentinel = F.array_append(F.array_distinct("terms"), F.lit(None))
    return (
        tokenized_docs.select(group_col, F.explode(terms_with_sentinel).alias("term"))
        .groupBy(group_col, "term")
        .agg(_doc_count())
    )


def _with_group_sizes(
    df: DataFrame, counts: DataFrame, group_col: str, largest: int | None
) -> DataFrame:
    group_sizes = counts.filter("term IS NULL").select(
        group_col, F.col("doc_count").alias("group_docs")
    )
    return join_group_columns(
        df,
        _select_largest_groups(group_sizes, group_col, largest),
        [group_col],
        weight="group_docs",
    )


def top_terms(
    documents: DataFrame, group_col: str, n: int, largest: int | None = None
) -> DataFrame:
    """Return each group's top ``n`` terms by document frequency, optionally tokenizing only the ``largest`` groups."""
    group_sizes = _select_largest_groups(
        count_group_documents(documents, group_col), group_col, largest
    )
    counts = term_counts(
        join_group_columns(documents, group_sizes, [group_col], weight="group_docs"),
        group_col,
        "group_docs",
    )
    return top_rows(counts, [group_col], [F.desc("doc_count"), "term"], n, "term_rank")


def top_terms_from_counts(
    counts: DataFrame, group_col: str, n: int, largest: int | None = None
) -> DataFrame:
    """Compute ``top_terms`` from stored ``count_terms_by_group`` output."""
    counts_with_sizes = _with_group_sizes(
        counts.filter("term IS NOT NULL"), counts, group_col, largest
    )
    return top_rows(
        counts_with_sizes, [group_col], [F.desc("doc_count"), "term"], n, "term_rank"
    )


def significant_terms(
    documents: DataFrame, group_col: str, n: int, largest: int | None = None
) -> DataFrame:
    """Return the ``n`` most significant terms relative to the corpus, for every group or only the ``largest``."""
    counts = count_terms_by_group(tokenize_documents(documents, group_col), group_col)
    counts, metrics = checkpoint_with_metrics(
        counts, *build_sum_aggregates(documents="IF(term IS NULL, doc_count, 0)")
    )
    return significant_terms_from_counts(
        counts, metrics["documents"], group_col, n, largest
    )


def significant_terms_from_counts(
    counts: DataFrame,
    total_docs: int,
    group_col: str,
    n: int,
    largest: int | None = None,
) -> DataFrame:
    """Compute ``significant_terms`` from stored ``count_terms_by_group`` output covering ``total_docs`` documents."""
    is_candidate = (
        F.isnotnull(group_col)
        & F.isnotnull("term")
        & (F.col("doc_count") >= MIN_DOCUMENTS)
    )
    background_counts = (
        counts.groupBy("term")
        .agg(
            F.sum("doc_count").alias("background_count"),
            F.count_if(is_candidate).alias("_groups"),
        )
        .filter("_groups > 0")
    )
    candidates = _with_group_sizes(
        counts.filter(is_candidate), counts, group_col, largest
    )
    candidates = join_group_columns(
        candidates, background_counts, ["term"], weight="_groups"
    )
    return _rank_by_jlh(candidates, group_col, F.lit(total_docs), n)


def significant_terms_by_cluster(documents: DataFrame, n: int) -> DataFrame:
    """Compute ``significant_terms`` for all clusters without materializing or joining on the vocabulary.

    There are few clusters, so each term's counts fit in one small window partition. Ineligible terms are filtered
    out at that stage, and each task emits only its top ``n`` terms per cluster.
    """
    cluster_sizes, metrics = checkpoint_with_metrics(
        count_group_documents(documents, "cluster_id"),
        *build_sum_aggregates(documents="group_docs"),
    )
    background_count = F.sum("doc_count").over(Window.partitionBy("term"))
    counts = term_counts(documents, "cluster_id").withColumn(
        "background_count", background_count
    )
    candidates = join_group_columns(
        counts.filter(F.col("doc_count") >= MIN_DOCUMENTS),
        cluster_sizes,
        ["cluster_id"],
        weight="group_docs",
    )
    return _rank_by_jlh(candidates, "cluster_id", F.lit(metrics["documents"]), n)


def emerging_terms(review_versions: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most significant terms in each app's new English reviews, relative to all its English reviews.

    ``review_versions`` contains rows from a dump (null ``update_id``) and from later crawls. Each review is
    deduplicated to its latest version, and is new if the dump has no version of it with the same text.
    """
    valid_versions = review_versions.filter("review_id IS NOT NULL").select(
        "review_id", *VERSION_ORDER, "app_id", "language", "review"
    )
    text_hash = F.xxhash64("review")
    dump_hashes = F.collect_set(F.when(F.isnull("update_id"), text_hash)).alias(
        "dumped_texts"
    )
    latest_reviews = checkpoint(
        max_row_per_key(
            valid_versions, ["review_id"], VERSION_ORDER, dump_hashes
        ).filter(is_english())
    )
    return significant_terms_in_subset(
        latest_reviews, ~F.array_contains("dumped_texts", text_hash), n
    )


def significant_terms_in_subset(
    reviews: DataFrame, predicate: Column, n: int
) -> DataFrame:
    """Return each app's ``n`` most significant terms in reviews matching ``predicate``, relative to all its reviews."""
    flagged_reviews = reviews.filter("app_id IS NOT NULL").withColumn(
        "chosen", predicate
    )
    counts = (
        explode_terms(flagged_reviews, "app_id", "chosen", text="review")
        .groupBy("app_id", "term")
        .agg(
            F.count_if("chosen").alias("doc_count"),
            F.count("*").alias("background_count"),
        )
        .filter(F.col("doc_count") >= MIN_DOCUMENTS)
    )
    app_sizes = flagged_reviews.groupBy("app_id").agg(
        F.count_if("chosen").alias("group_docs"), F.count("*").alias("app_docs")
    )
    candidates = join_group_columns(counts, app_sizes, ["app_id"], weight="app_docs")
    return _rank_by_jlh(candidates, "app_id", F.col("app_docs"), n)


def _rank_by_jlh(
    candidates: DataFrame, group_col: str, background_docs: Column, n: int
) -> DataFrame:
    """Rank terms by JLH score: the difference between foreground and background share, times their ratio."""
    foreground_share = F.try_divide("doc_count", "group_docs")
    background_share = F.try_divide("background_count", background_docs)
    significance = (
        (foreground_share - background_share) * foreground_share / background_share
    )
    overrepresented_terms = candidates.filter(
        foreground_share > background_share
    ).select(
        group_col,
        "term",
        "doc_count",
        "background_count",
        significance.alias("significance"),
    )
    ranked = top_rows(
        overrepresented_terms,
        [group_col],
        [F.round("significance", 9).desc(), "term"],
        n,
        "term_rank",
    )
    return ranked.select(
        group_col, "term", "term_rank", "doc_count", "background_count", "significance"
    )


def compute_term_score_stats(documents: DataFrame) -> DataFrame:
    """Compute the document count, distinct cluster count and mean review score per term."""
    return (
        explode_terms(documents, "cluster_id", "review_score")
        .groupBy("term")
        .agg(
            _doc_count(),
            F.count_distinct("cluster_id").alias("clusters"),
            F.avg("review_score").alias("avg_score"),
        )
        .filter(F.col("doc_count") >= MIN_DOCUMENTS)
    )


def estimate_task_count(spark: SparkSession, num_occurrences: int) -> int | None:
    """Estimate the task count for ``num_occurrences`` term occurrences; return None to let Spark size small inputs."""
    num_tasks = math.ceil(num_occurrences / TERMS_PER_TASK)
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def postings(tokenized_docs: DataFrame) -> DataFrame:
    """Build an inverted index, one row per term and document, from checkpointed ``tokenize_documents`` output.

    Range partitioning by term and id limits a lookup to a few files, while the id spreads skewed terms over many.
    The task count grows with the index to keep task size bounded, regardless of the session's partition count.
    """
    doc_frequencies = (
        tokenized_docs.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(_doc_count())
    )
    repartition_args = ["term", "review_id"]
    if num_partitions := estimate_task_count(
        tokenized_docs.sparkSession,
        tokenized_docs.agg(*build_sum_aggregates(terms="size(terms)")).first().terms,
    ):
        tokenized_docs = tokenized_docs.repartition(num_partitions, "review_id")
        repartition_args = [num_partitions, *repartition_args]
    term_positions = tokenized_docs.select(
        "review_id", F.posexplode("terms").alias("position", "term")
    )
    inverted_index = (
        join_group_columns(
            term_positions, doc_frequencies, ["term"], weight="doc_count"
        )
        .repartitionByRange(*repartition_args)
        .groupBy("term", "review_id", "doc_count")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.min("position").alias("first_position"),
        )
    )
    sorted_index = inverted_index.sortWithinPartitions("term", "review_id")
    return sorted_index.select(
        "term", "review_id", "occurrences", "first_position", "doc_count"
    )
