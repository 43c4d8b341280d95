"""DuckDB SQL equivalents of the queries in ``plans.updates``, using a full recomputation."""

from reviewscope.plans.common_sql import REVIEW_COLUMNS, SCORE, relevancy_cte

_VERSIONS_CTE = """
WITH sightings AS (FROM (FROM reviews UNION ALL BY NAME FROM review_updates) WHERE review_id NOTNULL),
current_versions AS (
    SELECT DISTINCT ON (review_id) * FROM sightings
    ORDER BY timestamp_updated DESC NULLS LAST, update_id DESC NULLS LAST, row_no DESC),
old_versions AS (
    SELECT DISTINCT ON (review_id) * FROM sightings WHERE update_id ISNULL
    ORDER BY timestamp_updated DESC NULLS LAST, row_no DESC)"""

UPSERT_REVIEW_UPDATES = f"""{_VERSIONS_CTE}
SELECT {REVIEW_COLUMNS}, update_id,
    CASE WHEN review_id NOT IN (SELECT review_id FROM old_versions) THEN 'inserted'
        WHEN update_id NOTNULL THEN 'updated' ELSE 'kept' END AS outcome
FROM current_versions
"""

REFRESH_APP_SCORE_STATS = f"""{_VERSIONS_CTE}
SELECT app_id, count(old_score) AS old_reviews, avg(old_score) AS old_avg_score, max(old_score) AS old_max_score,
    count(score) AS total_reviews, avg(score) AS app_avg_score, max(score) AS app_max_score
FROM (
    SELECT app_id, {SCORE} AS old_score FROM old_versions
    UNION ALL BY NAME
    SELECT app_id, {SCORE} AS score FROM current_versions)
GROUP BY app_id
"""

REFRESH_PROFILE_RELEVANCY = f"""{_VERSIONS_CTE}, {relevancy_cte("current_versions")}
SELECT review_id, profile, relevancy, avg(relevancy) OVER (PARTITION BY profile) AS profile_relevancy FROM rated
"""

APP_VERDICT_CHANGES = f"""{_VERSIONS_CTE},
histories AS (
    SELECT app_id, recommended AS last_verdict, first_value(recommended) OVER versions AS first_verdict
    FROM sightings WHERE recommended NOTNULL
    WINDOW versions AS (PARTITION BY review_id ORDER BY timestamp_updated NULLS FIRST, update_id NULLS FIRST, row_no)
    QUALIFY row_number() OVER versions = count(*) OVER (PARTITION BY review_id))
SELECT app_id, count(*) AS reviews,
    count(*) FILTER (first_verdict AND NOT last_verdict) AS turned_negative,
    count(*) FILTER (last_verdict AND NOT first_verdict) AS turned_positive,
    avg(first_verdict::INT) AS first_recommended_share, avg(last_verdict::INT) AS recommended_share
FROM histories GROUP BY app_id
"""
