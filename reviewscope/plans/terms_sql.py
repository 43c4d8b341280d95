"""DuckDB SQL equivalents of the queries in ``plans.terms``."""

from reviewscope.plans.common_sql import terms_sql
from reviewscope.plans.search_sql import BATCH_INDEX_LOOKUPS

_DOCUMENT_TERMS_CTE = f"held AS (SELECT *, unnest(list_distinct({terms_sql('review_text')})) AS term FROM indexed_reviews)"


def _group_sizes_cte(group_col: str, max_groups: int | str) -> str:
    return f"""sizes AS (
        SELECT {group_col}, count(*) AS group_docs FROM indexed_reviews
        GROUP BY {group_col} ORDER BY group_docs DESC, {group_col} LIMIT {max_groups})"""


def _top_significant_terms_sql(group_col: str) -> str:
    """Build SQL that ranks terms in ``shares`` by significance, from group rate ``f`` and background rate ``b``."""
    return f"""
    SELECT {group_col}, term,
        row_number() OVER (PARTITION BY {group_col} ORDER BY round((f - b) * f / b, 9) DESC, term)::INT AS term_rank,
        doc_count, background_count, (f - b) * f / b AS significance
    FROM shares WHERE doc_count >= 3 AND f > b QUALIFY term_rank <= 10"""


def _index_significant_terms_sql(group_col: str, max_groups: int | str) -> str:
    return f"""
    WITH {_DOCUMENT_TERMS_CTE}, {_group_sizes_cte(group_col, max_groups)},
    shares AS (
        SELECT *, doc_count / group_docs AS f, background_count / (SELECT count(*) FROM indexed_reviews) AS b
        FROM (SELECT {group_col}, term, count(*) AS doc_count FROM held GROUP BY ALL)
        JOIN (SELECT term, count(*) AS background_count FROM held GROUP BY ALL) USING (term)
        JOIN sizes USING ({group_col}))
    {_top_significant_terms_sql(group_col)}"""


def _app_significant_terms_sql(source: str, subset_filter: str) -> str:
    return f"""
    WITH english AS (
        SELECT *, count(*) OVER app AS app_rows, count(*) FILTER ({subset_filter}) OVER app AS chosen_rows
        FROM {source} WHERE language = 'english' AND app_id NOTNULL WINDOW app AS (PARTITION BY app_id)),
    shares AS (
        SELECT app_id, term, count(*) FILTER ({subset_filter}) AS doc_count, count(*) AS background_count,
            doc_count / nullif(chosen_rows, 0) AS f, background_count / app_rows AS b
        FROM (SELECT *, unnest(list_distinct({terms_sql("review")})) AS term FROM english)
        GROUP BY app_id, term, app_rows, chosen_rows)
    {_top_significant_terms_sql("app_id")}"""


CLUSTER_TOP_TERMS = f"""
WITH {_DOCUMENT_TERMS_CTE}, {_group_sizes_cte("cluster_id", 2)}
SELECT cluster_id, term, row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, term)::INT AS term_rank,
    count(*) AS doc_count, group_docs AS cluster_docs
FROM held JOIN sizes USING (cluster_id) GROUP BY cluster_id, term, group_docs QUALIFY term_rank <= 20
"""

CLUSTER_TERM_COUNTS = f"WITH {_DOCUMENT_TERMS_CTE} SELECT cluster_id, term, count(*) AS doc_count FROM held GROUP BY ALL"

CLUSTER_SIGNIFICANT_TERMS = _index_significant_terms_sql("cluster_id", 10)

APP_SIGNIFICANT_TERMS = _index_significant_terms_sql("app_id", "ALL")

APPROX_SIGNIFICANT_TERMS = f"""
SELECT cluster_id, term_rank, term, significance FROM ({_index_significant_terms_sql("cluster_id", "ALL")})
"""

APP_COMPLAINT_TERMS = _app_significant_terms_sql("reviews", "NOT recommended")

_CURRENT_VERSIONS = """(
    SELECT *, NOT EXISTS (
        FROM reviews old WHERE old.review_id = seen.review_id AND old.review IS NOT DISTINCT FROM seen.review) AS is_new
    FROM (FROM reviews UNION ALL BY NAME FROM review_updates) seen WHERE review_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY timestamp_updated DESC, update_id DESC, row_no DESC) = 1)"""

APP_EMERGING_TERMS = _app_significant_terms_sql(_CURRENT_VERSIONS, "is_new")

TERM_AVG_SCORE = f"""
WITH {_DOCUMENT_TERMS_CTE}
SELECT term, count(*) AS doc_count, count(DISTINCT cluster_id) AS clusters, avg(review_score) AS avg_score
FROM held GROUP BY term HAVING doc_count >= 3
"""

SEARCH_TERM_POSTINGS = f"""
WITH analysed AS (SELECT review_id, {terms_sql("review_text")} AS terms FROM indexed_reviews)
SELECT term, review_id, count(*)::INT AS occurrences, min(place)::INT AS first_position,
    count(*) OVER (PARTITION BY term) AS doc_count
FROM (SELECT review_id, unnest(terms) AS term, unnest(range(len(terms))) AS place FROM analysed)
GROUP BY term, review_id
"""

SERVE_TERM_QUERIES = f"""
SELECT 'top_terms' AS question, cluster_id AS subject_id, term_rank AS answer_rank, * EXCLUDE (term_rank)
FROM ({CLUSTER_TOP_TERMS})
UNION ALL BY NAME
SELECT 'significant_terms' AS question, cluster_id AS subject_id, term_rank AS answer_rank, * EXCLUDE (term_rank)
FROM ({CLUSTER_SIGNIFICANT_TERMS})
UNION ALL BY NAME
SELECT 'lookup' AS question, request_id AS subject_id, hit_rank AS answer_rank, * EXCLUDE (request_id, hit_rank)
FROM ({BATCH_INDEX_LOOKUPS})
"""

RANKED_WORD_SEARCH = f"""
WITH postings AS ({SEARCH_TERM_POSTINGS}),
lengths AS (SELECT review_id, sum(occurrences) AS length FROM postings GROUP BY ALL),
weights AS (
    SELECT term AS word, review_id, app_id, review_score,
        ln(1 + ((SELECT count(*) FROM lengths) - doc_count + 0.5e0) / (doc_count + 0.5e0)) * 2.2e0 * occurrences
            / (occurrences + 1.2e0 * (0.25e0 + 0.75e0 * length / (SELECT avg(length) FROM lengths))) AS weight
    FROM postings JOIN lengths USING (review_id) JOIN indexed_reviews USING (review_id)),
words AS (SELECT *, unnest(list_distinct({terms_sql("term")})) AS word FROM search_requests)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(sum(weight), 9) DESC, review_id)::INT
    AS hit_rank, review_id, weights.app_id, sum(weight) AS relevance
FROM words JOIN weights USING (word)
WHERE (words.app_id ISNULL OR words.app_id = weights.app_id)
    AND (words.review_score ISNULL OR words.review_score = weights.review_score)
GROUP BY request_id, max_hits, review_id, weights.app_id QUALIFY hit_rank <= coalesce(max_hits, 10)
"""
