"""DuckDB SQL queries that compute the final results of ``plans.streams``."""

from reviewscope.plans.common_sql import (
    IS_CANDIDATE,
    SCORE,
    assigned_cte,
    relevancy_cte,
)
from reviewscope.plans.publishing_sql import PUBLISH_REVIEW_INDEX

_DELIVERIES_CTE = f"""
WITH deliveries AS (SELECT DISTINCT *, {SCORE} AS review_score FROM review_updates),
datable AS (FROM deliveries WHERE app_id NOTNULL AND timestamp_updated BETWEEN 0 AND 253370764799),
current_versions AS (
    SELECT DISTINCT ON (review_id) * FROM deliveries WHERE review_id NOTNULL
    ORDER BY timestamp_updated DESC NULLS LAST, update_id DESC)"""

STREAM_CLEAN_AND_SCORE = rf"""{_DELIVERIES_CTE}
SELECT update_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, review_id, app_id,
    nullif(regexp_replace(review, '[\r\n\t]', '', 'g'), '') AS review_text, review_score
FROM deliveries WHERE language = 'english' AND review_id NOTNULL
"""

STREAM_REVIEW_RELEVANCY = f"""{_DELIVERIES_CTE}, {relevancy_cte("deliveries", bounds_source="reviews")}
SELECT update_id, review_id, known_app, relevancy FROM rated
"""

STREAM_APP_SCORE_STATS = f"""{_DELIVERIES_CTE}
SELECT app_id, count(*) AS total_reviews, avg(review_score) AS app_avg_score, max(review_score) AS app_max_score
FROM current_versions GROUP BY app_id
"""

STREAM_BEST_REVIEWS = f"""{_DELIVERIES_CTE}
SELECT app_id,
    row_number() OVER (PARTITION BY app_id ORDER BY round(review_score, 6) DESC, review_id)::INT AS hit_rank,
    review_id, update_id, review_score
FROM current_versions WHERE app_id NOTNULL QUALIFY hit_rank <= 10
"""

STREAM_DAILY_APP_SCORES = f"""{_DELIVERIES_CTE}
SELECT app_id, make_timestamp(timestamp_updated * 1000000)::DATE AS review_day, count(*) AS updates,
    count(*) FILTER (epoch_us(fetched_at) > (timestamp_updated + 86400) * 1000000) AS late_updates,
    avg(review_score) AS avg_score, max(review_score) AS max_score
FROM datable GROUP BY 1, 2
"""

STREAM_NEGATIVE_SURGES = f"""{_DELIVERIES_CTE}
SELECT app_id, make_timestamp((timestamp_updated // 21600 - back) * 21600 * 1000000) AS window_start,
    count(*) AS updates, count(*) FILTER (NOT recommended) AS negative_updates
FROM (SELECT *, unnest(range(4)) AS back FROM datable)
GROUP BY 1, 2 HAVING updates >= 3 AND 2 * negative_updates > updates
"""

STREAM_ASSIGN_CLUSTERS = f"""{_DELIVERIES_CTE},
candidates AS (FROM deliveries WHERE {IS_CANDIDATE}), {assigned_cte("candidates", "update_id")}
SELECT update_id, review_id, centre_id, squared_distance FROM candidates JOIN assigned USING (update_id)
"""

STREAM_PUBLISH_INDEX = PUBLISH_REVIEW_INDEX

STREAM_CRAWLS_TO_INDEX = rf"""
WITH current_versions AS (
    SELECT DISTINCT ON (review_id) *, {SCORE} AS review_score
    FROM (FROM reviews UNION ALL BY NAME FROM review_updates) WHERE review_id NOTNULL
    ORDER BY timestamp_updated DESC NULLS LAST, update_id DESC NULLS LAST, row_no DESC),
english AS (
    SELECT *, avg(review_score) OVER app AS app_avg_score, max(review_score) OVER app AS app_max_score,
        count(*) OVER app AS total_reviews
    FROM current_versions WHERE language = 'english' WINDOW app AS (PARTITION BY app_id)),
published AS (FROM english WHERE recommended), {assigned_cte("published", "review_id")}
SELECT review_id, nullif(regexp_replace(review, '[\r\n\t]', '', 'g'), '') AS review_text, app_id, review_score,
    app_avg_score, app_max_score, total_reviews, centre_id AS cluster_id
FROM published JOIN assigned USING (review_id)
"""
