"""Lookups and cluster summaries over the published documents."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.text import distinct_terms, terms
from reviewscope.operators.joins import (
    broadcast_if_small,
    join_group_columns,
    null_safe_join,
    make_semi_join_filter,
)
from reviewscope.operators.ranking import get_window_group_limit, top_rows
from reviewscope.operators.terms import estimate_task_count, explode_terms
from reviewscope.session import checkpoint, checkpoint_with_metrics

DEFAULT_HITS = 10

_FILTERS = ["wanted_app", "wanted_score", "wanted_term"]
_HIT_COLUMNS = ["review_id", "app_id", "review_score", "cluster_id"]
# Standard values of the BM25 parameters k1 and b.
_SATURATION, _LENGTH_EFFECT = 1.2, 0.75

# Filter masks: each tuple flags which of the three filters a lookup sets.
_Shapes = list[tuple[bool, ...]]
# Joins lookups with their matching documents, given the filter masks in use.
_MatchFn = Callable[[DataFrame, _Shapes], DataFrame]


def _hit_order() -> list[Column]:
    return [F.desc_nulls_last("review_score"), F.asc("review_id")]


def _top_n_with_rank(
    df: DataFrame, order: list[Column], n: int, rank_col: str
) -> DataFrame:
    return (
        df.orderBy(order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(order)))
    )


def filter_by_app_and_score(
    documents: DataFrame, app_id: int | None, score: float | None, n: int = DEFAULT_HITS
) -> DataFrame:
    """Return the first ``n`` documents, ordered by id, that match the app and score exactly."""
    matches = documents.filter(
        (F.col("app_id") == app_id) & (F.col("review_score") == score)
    )
    return matches.orderBy("review_id").limit(n)


def get_top_app_documents(
    documents: DataFrame, app_id: int | None, n: int = DEFAULT_HITS
) -> DataFrame:
    """Return an app's top ``n`` documents by score, with their ``hit_rank``."""
    top_documents = _top_n_with_rank(
        documents.filter(F.col("app_id") == app_id), _hit_order(), n, "hit_rank"
    )
    return top_documents.select("hit_rank", *documents.columns)


def find_largest_app(documents: DataFrame) -> tuple[int | None, float | None]:
    """Return the id and maximum score of the app with the most documents."""
    by_app = documents.filter("app_id IS NOT NULL").groupBy("app_id")
    app_stats = by_app.agg(
        F.count("*").alias("docs"), F.max("review_score").alias("score")
    )
    largest_app = app_stats.orderBy(F.desc("docs"), "app_id").first()
    return (largest_app.app_id, largest_app.score) if largest_app else (None, None)


def compute_cluster_score_stats(documents: DataFrame, largest: int = 10) -> DataFrame:
    """Compute the size and mean score of the ``largest`` clusters."""
    cluster_stats = documents.groupBy("cluster_id").agg(
        F.count("*").alias("doc_count"), F.avg("review_score").alias("avg_score")
    )
    ranked = _top_n_with_rank(
        cluster_stats,
        [F.desc("doc_count"), F.asc("cluster_id")],
        largest,
        "cluster_rank",
    )
    return ranked.select("cluster_id", "cluster_rank", "doc_count", "avg_score")


def compute_cluster_distribution(documents: DataFrame) -> DataFrame:
    """Compute each cluster's share of each app's documents, and the ``lift`` over its share of all documents."""
    aggregates = F.count("*").alias("doc_count"), F.avg("review_score").alias(
        "avg_score"
    )
    app_cluster_stats, metrics = checkpoint_with_metrics(
        documents.groupBy("app_id", "cluster_id").agg(*aggregates),
        F.sum("doc_count").alias("documents"),
    )
    # A per-app window stays small (at most one row per cluster). A cluster may have one row per app, so use a join.
    app_share = F.col("doc_count") / F.sum("doc_count").over(
        Window.partitionBy("app_id")
    )
    cluster_sizes = app_cluster_stats.groupBy("cluster_id").agg(
        F.sum("doc_count").alias("cluster_docs")
    )
    stats_with_sizes = join_group_columns(
        app_cluster_stats, cluster_sizes, ["cluster_id"], weight="cluster_docs"
    )
    overall_share = F.col("cluster_docs") / F.lit(metrics["documents"])
    return stats_with_sizes.select(
        "app_id",
        "cluster_id",
        "doc_count",
        app_share.alias("app_share"),
        (app_share / overall_share).alias("lift"),
        "avg_score",
    )


def run_search_requests(
    requests: DataFrame, documents: DataFrame, postings: DataFrame | None = None
) -> DataFrame:
    """Return the top-scoring hits per request, or one row with ``hit_rank`` 0 if a request has none.

    Terms are looked up in the stored ``postings`` if provided. Otherwise the documents are tokenized, but only if
    at least one request filters on a term.
    """

    def match_documents(lookups: DataFrame, filter_masks: _Shapes) -> DataFrame:
        candidate_dfs = []
        if masks_without_term := [mask for mask in filter_masks if not mask[-1]]:
            candidate_dfs.append(
                _explode_filter_keys(
                    documents.select(_HIT_COLUMNS), F.lit(""), masks_without_term
                )
            )
        if masks_with_term := [mask for mask in filter_masks if mask[-1]]:
            filter_terms = make_semi_join_filter(
                lookups.selectExpr("wanted_term AS term").distinct()
            )
            if postings is None:
                doc_terms = filter_terms(explode_terms(documents, *_HIT_COLUMNS))
            else:
                doc_terms = documents.select(_HIT_COLUMNS).join(
                    filter_terms(postings.select("term", "review_id")), "review_id"
                )
            candidate_dfs.append(
                _explode_filter_keys(doc_terms, F.col("term"), masks_with_term).drop(
                    "term"
                )
            )
        return null_safe_join(
            reduce(DataFrame.unionByName, candidate_dfs), lookups, _FILTERS
        )

    hits = _join_request_hits(requests, F.col("term"), match_documents, _hit_order())
    return hits.select(
        "request_id", F.coalesce("hit_rank", F.lit(0)).alias("hit_rank"), *_HIT_COLUMNS
    )


def rank_by_bm25(
    requests: DataFrame, documents: DataFrame, postings: DataFrame
) -> DataFrame:
    """Rank the documents containing any word of each request's ``term`` by descending BM25 ``relevance``.

    ``documents`` must have a ``length`` column, measured in terms. Requests with no words or matches return no rows.
    """
    total_docs, avg_length = (
        documents.filter("length > 0").agg(F.count("*"), F.avg("length")).first()
    )
    idf = F.log(
        1 + (total_docs - F.col("doc_count") + 0.5) / (F.col("doc_count") + 0.5)
    )
    length_norm = _SATURATION * (
        1 - _LENGTH_EFFECT + _LENGTH_EFFECT * F.col("length") / F.lit(avg_length)
    )
    term_weight = (
        idf
        * (_SATURATION + 1)
        * F.col("occurrences")
        / (F.col("occurrences") + length_norm)
    )

    def match_documents(lookups: DataFrame, filter_masks: _Shapes) -> DataFrame:
        query_terms = lookups.withColumn("words", F.col("wanted_term"))
        query_terms = broadcast_if_small(
            query_terms.withColumn("wanted_term", F.explode(F.split("words", " ")))
        )
        doc_terms = make_semi_join_filter(
            query_terms.selectExpr("wanted_term AS term").distinct()
        )(postings).join(documents, "review_id")
        weighted_terms = doc_terms.select(
            "term", "review_id", "app_id", "review_score", term_weight.alias("weight")
        )
        matches = null_safe_join(
            _explode_filter_keys(weighted_terms, F.col("term"), filter_masks),
            query_terms,
            _FILTERS,
        )
        matches = matches.withColumn("wanted_term", F.col("words"))
        # The aggregation has nearly one group per match, so derive the partition count from the match count.
        if num_partitions := estimate_task_count(matches.sparkSession, matches.count()):
            matches = matches.repartition(num_partitions, "review_id", "wanted_term")
        return matches.groupBy(*lookups.columns, "review_id", "app_id").agg(
            F.sum("weight").alias("relevance")
        )

    normalized_query = F.array_join(F.sort_array(distinct_terms("term")), " ")
    hits = _join_request_hits(
        requests.filter(normalized_query != ""),
        normalized_query,
        match_documents,
        [F.round("relevance", 9).desc(), F.asc("review_id")],
    )
    return hits.filter("hit_rank IS NOT NULL").select(
        "request_id", "hit_rank", "review_id", "app_id", "relevance"
    )


def diagnose_search_misses(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the requests with no hits, each with the first ``reason`` that applies."""
    results = run_search_requests(
        requests.withColumn("max_hits", F.least("max_hits", F.lit(1))), documents
    )
    unmatched_requests = checkpoint(
        requests.join(results.filter("hit_rank = 0"), "request_id", "left_semi")
    )
    diagnostics = unmatched_requests
    for column, source_df in (
        ("app_id", documents),
        ("review_score", documents),
        ("term", explode_terms(documents)),
    ):
        requested_values = (
            unmatched_requests.filter(F.isnotnull(column))
            .groupBy(column)
            .agg(F.count("*").alias(f"unknown_{column}"))
        )
        unknown_values = requested_values.join(
            source_df.select(column).distinct(), column, "left_anti"
        )
        diagnostics = join_group_columns(
            diagnostics,
            unknown_values,
            [column],
            weight=f"unknown_{column}",
            how="left",
        )
    reason = (
        F.when(F.col("max_hits") < 1, "no_hits_wanted")
        .when(F.isnotnull("unknown_app_id"), "unknown_app")
        .when(F.isnotnull("unknown_review_score"), "unknown_score")
        .when(F.isnull("unknown_term"), "no_document_meets_all")
        .when(terms("term") == F.array("term"), "unknown_term")
        .otherwise("not_one_lower_case_word")
    )
    return diagnostics.select(*requests.columns, reason.alias("reason"))


def _depth_bucket(hits_col: str) -> Column:
    """Bucket a hit count by powers of two: 1 for up to 2, 2 for up to 4, 3 for up to 8, etc.; null for no hits."""
    return F.expr(f"IF({hits_col} > 0, length(bin({hits_col} - 1)), NULL)")


def _join_request_hits(
    requests: DataFrame, term: Column, match_fn: _MatchFn, order: list[Column]
) -> DataFrame:
    """Left-join each request with its top matches by ``order``; unmatched requests have a null ``hit_rank``.

    Requests with identical filters are deduplicated into one lookup that uses their largest hit limit. Its hits are
    replicated per depth bucket (``level``), so no request joins with more than twice as many hits as it asked for.
    """
    keyed_requests = requests.select(
        "request_id",
        F.col("app_id").alias("wanted_app"),
        F.col("review_score").alias("wanted_score"),
        term.alias("wanted_term"),
        F.coalesce("max_hits", F.lit(DEFAULT_HITS)).alias("hits"),
    ).withColumn("level", _depth_bucket("hits"))
    by_filters = keyed_requests.filter("hits > 0").groupBy(_FILTERS)
    lookups = broadcast_if_small(
        by_filters.agg(F.max("hits").alias("depth"), F.count("*").alias("requests"))
    )
    depth_buckets = F.explode(
        F.sequence(_depth_bucket("hit_rank"), _depth_bucket("depth"))
    )
    hits = _top_hits_per_lookup(lookups, match_fn, order).withColumn(
        "level", depth_buckets
    )
    request_hits = join_group_columns(
        keyed_requests, hits, [*_FILTERS, "level"], weight="requests", how="left"
    )
    return request_hits.filter("hit_rank IS NULL OR hit_rank <= hits")


def _top_hits_per_lookup(
    lookups: DataFrame, match_fn: _MatchFn, order: list[Column]
) -> DataFrame:
    """Return the top ``depth`` matches per lookup. Deep lookups are ranked separately to avoid slowing the rest."""
    is_shallow = F.col("depth") <= get_window_group_limit(lookups)
    filter_masks, shallow_limit, deep_limit = lookups.agg(
        F.collect_set(F.struct(*map(F.isnotnull, _FILTERS))),
        F.max(F.when(is_shallow, F.col("depth"))),
        F.max(F.when(~is_shallow, F.col("depth"))),
    ).first()
    matches = match_fn(lookups, sorted(filter_masks) or [(False, False, False)])

    def rank_matches(df: DataFrame, n: int) -> DataFrame:
        return top_rows(df, _FILTERS, order, n, "hit_rank").filter("hit_rank <= depth")

    hits = rank_matches(matches.filter(is_shallow), shallow_limit or 0)
    return (
        hits.unionByName(rank_matches(matches.filter(~is_shallow), deep_limit))
        if deep_limit
        else hits
    )


def _explode_filter_keys(
    df: DataFrame, term: Column, filter_masks: _Shapes
) -> DataFrame:
    """Explode each row into one row per distinct join key produced by ``filter_masks``.

    Unused filters are null in the key, which turns optional filters into a plain equi-join.
    """
    values = F.col("app_id"), F.col("review_score"), term
    join_keys = [
        F.struct(
            *[
                F.when(F.lit(is_set), value).alias(name)
                for is_set, value, name in zip(mask, values, _FILTERS)
            ]
        )
        for mask in filter_masks
    ]
    # Deduplicate the keys: two masks can produce the same key when a document column is null.
    return df.select("*", F.inline(F.array_distinct(F.array(*join_keys))))
