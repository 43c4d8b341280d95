"""DuckDB SQL equivalents of the ``plans.publishing`` queries."""

from reviewscope.plans.common_sql import DOCUMENTS_CTE, RECORDS_CTE, SCORE, terms_sql
from reviewscope.schemas import DOCUMENT

PUBLISH_REVIEW_INDEX = f"WITH {DOCUMENTS_CTE} SELECT * FROM new_documents"

# Documents from an end-to-end run, without cluster ids because those cannot be computed in SQL.
DUMP_DOCUMENTS_WITHOUT_CLUSTER = rf"""
WITH {RECORDS_CTE},
english AS (
    SELECT *, nullif(regexp_replace(review, '[\r\n\t]', '', 'g'), '') AS review_text, {SCORE} AS review_score
    FROM records WHERE is_full AND language = 'english')
SELECT review_id, review_text, app_id, review_score, avg(review_score) OVER app AS app_avg_score,
    max(review_score) OVER app AS app_max_score, count(*) OVER app AS total_reviews
FROM english
WINDOW app AS (PARTITION BY app_id)
QUALIFY review_id NOTNULL AND bool_or(recommended) OVER (PARTITION BY review_id)
    AND row_number() OVER (PARTITION BY review_id ORDER BY row_no DESC NULLS LAST, review_score DESC,
        app_id DESC NULLS LAST, review_text DESC NULLS LAST) = 1
"""

PUBLISH_INPUT_RECONCILIATION = f"""
WITH {DOCUMENTS_CTE},
s AS (SELECT review_id FROM usable_scored),
c AS (SELECT review_id FROM usable_clusters)
SELECT (SELECT count(*) FROM scored_lines) AS scored_read, (SELECT count(*) FROM s) AS scored_usable,
    (SELECT count(*) FROM cluster_lines) AS cluster_read, (SELECT count(*) FROM c) AS cluster_usable,
    (SELECT count(*) FROM (FROM s INTERSECT FROM c)) AS matched_ids,
    (SELECT count(*) FROM (FROM s EXCEPT FROM c)) AS scored_only_ids,
    (SELECT count(*) FROM (FROM c EXCEPT FROM s)) AS cluster_only_ids,
    (SELECT count(*) FROM s JOIN c USING (review_id)) AS joined_pairs,
    (SELECT count(*) FROM (SELECT 1 FROM usable_clusters GROUP BY review_id HAVING count(DISTINCT cluster_id) > 1))
        AS conflicting_ids
"""

SCORED_REVIEWS_WITH_CLUSTER = f"""
WITH {DOCUMENTS_CTE}
SELECT s.line_no AS scored_line_no, c.line_no AS cluster_line_no, review_id, app_id, review_score, cluster_id
FROM usable_scored s LEFT JOIN usable_clusters c USING (review_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in DOCUMENT.names
)

INDEX_CHANGE_SET = f"""
WITH {DOCUMENTS_CTE}
SELECT coalesce(o.review_id, n.review_id) AS review_id,
    CASE WHEN o.review_id ISNULL THEN 'added' WHEN n.review_id ISNULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id
FROM indexed_reviews o FULL JOIN new_documents n ON o.review_id = n.review_id
WHERE changed_columns IS DISTINCT FROM ''
"""

UPSERT_REVIEW_INDEX = f"""
WITH {DOCUMENTS_CTE}
SELECT *, if(review_id IN (SELECT review_id FROM indexed_reviews), 'replaced', 'inserted') AS outcome
FROM new_documents
UNION ALL
SELECT *, 'kept' FROM indexed_reviews ANTI JOIN new_documents USING (review_id)
"""

REFRESH_CLUSTER_TERM_COUNTS = f"""
WITH both_states AS (
    SELECT cluster_id, review_text, true AS is_old FROM indexed_reviews
    UNION ALL
    SELECT cluster_id, review_text, false FROM ({UPSERT_REVIEW_INDEX}))
SELECT cluster_id, term, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT *, unnest(list_distinct({terms_sql("review_text")})) AS term FROM both_states)
GROUP BY cluster_id, term HAVING old_count <> new_count
"""

INDEX_FIGURE_AUDIT = """
WITH apps AS (
    SELECT app_id,
        greatest(count(DISTINCT app_avg_score), count(DISTINCT app_max_score), count(DISTINCT total_reviews))
            AS scoring_runs,
        count(*) AS doc_count,
        count(*) FILTER (app_avg_score ISNULL OR app_max_score ISNULL OR total_reviews ISNULL) AS docs_missing_figures,
        max(review_score) AS top_score, max(app_max_score) AS stored_max_score
    FROM indexed_reviews WHERE app_id NOTNULL GROUP BY app_id)
SELECT app_id,
    CASE WHEN scoring_runs > 1 THEN 'mixed_runs' WHEN top_score > stored_max_score THEN 'maximum_exceeded'
        WHEN stored_max_score > coalesce(top_score, '-inf'::DOUBLE) THEN 'maximum_not_held'
        WHEN docs_missing_figures > 0 THEN 'missing_figures' END AS problem,
    * EXCLUDE (app_id)
FROM apps WHERE problem NOTNULL
"""
