"""DuckDB SQL equivalents of the queries in ``plans.search``."""

from reviewscope.plans.common_sql import terms_sql

_LARGEST_APP_CTE = """
WITH of_app AS (
    SELECT * FROM indexed_reviews
    WHERE app_id = (
        SELECT app_id FROM indexed_reviews WHERE app_id NOTNULL
        GROUP BY app_id ORDER BY count(*) DESC, app_id LIMIT 1))"""

CLUSTER_AVG_SCORE = """
SELECT cluster_id, row_number() OVER (ORDER BY count(*) DESC, cluster_id)::INT AS cluster_rank,
    count(*) AS doc_count, avg(review_score) AS avg_score
FROM indexed_reviews GROUP BY cluster_id QUALIFY cluster_rank <= 10
"""

APP_SCORE_LOOKUP = f"""{_LARGEST_APP_CTE}
SELECT * FROM of_app WHERE review_score = (SELECT max(review_score) FROM of_app) ORDER BY review_id LIMIT 10
"""

APP_BEST_REVIEWS = f"""{_LARGEST_APP_CTE}
SELECT row_number() OVER (ORDER BY review_score DESC NULLS LAST, review_id)::INT AS hit_rank, *
FROM of_app QUALIFY hit_rank <= 10
"""

APP_CLUSTER_MIX = """
SELECT app_id, cluster_id, doc_count, app_share, app_share / overall_share AS lift, avg_score
FROM (
    SELECT app_id, cluster_id, count(*) AS doc_count, avg(review_score) AS avg_score,
        count(*) / sum(count(*)) OVER (PARTITION BY app_id) AS app_share,
        sum(count(*)) OVER (PARTITION BY cluster_id) / sum(count(*)) OVER () AS overall_share
    FROM indexed_reviews GROUP BY app_id, cluster_id)
"""

BATCH_INDEX_LOOKUPS = f"""
WITH analysed AS MATERIALIZED (SELECT *, {terms_sql("review_text")} AS terms FROM indexed_reviews),
hits AS (
    SELECT request_id, d.review_id, d.app_id, d.review_score, d.cluster_id,
        row_number() OVER (PARTITION BY request_id ORDER BY d.review_score DESC NULLS LAST, d.review_id) AS place
    FROM search_requests r JOIN analysed d
        ON (r.app_id ISNULL OR r.app_id = d.app_id)
        AND (r.review_score ISNULL OR r.review_score = d.review_score)
        AND (r.term ISNULL OR list_contains(d.terms, r.term))
    QUALIFY place <= coalesce(max_hits, 10))
SELECT request_id, coalesce(place, 0)::INT AS hit_rank, h.review_id, h.app_id, h.review_score, h.cluster_id
FROM search_requests LEFT JOIN hits h USING (request_id)
"""

SEARCH_MISS_REASONS = f"""
SELECT *, CASE
    WHEN max_hits < 1 THEN 'no_hits_wanted'
    WHEN app_id NOTNULL AND NOT EXISTS (FROM indexed_reviews d WHERE d.app_id = r.app_id) THEN 'unknown_app'
    WHEN review_score NOTNULL AND NOT EXISTS (FROM indexed_reviews d WHERE d.review_score = r.review_score)
        THEN 'unknown_score'
    WHEN term ISNULL OR term IN (SELECT unnest({terms_sql("review_text")}) FROM indexed_reviews)
        THEN 'no_document_meets_all'
    WHEN {terms_sql("term")} = [term] THEN 'unknown_term'
    ELSE 'not_one_lower_case_word' END AS reason
FROM search_requests r WHERE request_id IN (SELECT request_id FROM ({BATCH_INDEX_LOOKUPS}) WHERE hit_rank = 0)
"""
