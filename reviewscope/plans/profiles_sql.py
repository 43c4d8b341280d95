"""DuckDB SQL equivalents of the ``plans.profiles`` queries."""

from reviewscope.plans.common_sql import (
    EXPORT_CTE,
    SCORE,
    signal_bounds_sql,
    relevancy_cte,
)

_REVIEW_RELEVANCY_CTE = f"WITH {relevancy_cte('reviews')}"
_EXPORT_RELEVANCY_CTE = f"""
WITH {EXPORT_CTE},
full_lines AS (SELECT * FROM export_lines WHERE NOT is_header AND field_count = 24),
{relevancy_cte("full_lines")}"""

PROFILE_RELEVANCY_JOB = f"""{_EXPORT_RELEVANCY_CTE}
SELECT line_no, app_name, review_id, profile, relevancy,
    avg(relevancy) OVER (PARTITION BY profile) AS profile_relevancy
FROM rated
"""

LEGACY_PROFILE_COUNTS = f"""{_EXPORT_RELEVANCY_CTE}
SELECT concat_ws('|', coalesce(language, ''), if(f[10] NOTNULL, 'Positive', 'Negative'), author_class,
        if(f[15] NOTNULL, 'Store', 'Not Store'), if(f[16] NOTNULL, 'Purchased', 'Free')) AS profile,
    count(*) AS total_reviews
FROM rated GROUP BY 1
"""

APP_SIGNAL_BOUNDS = signal_bounds_sql("reviews")

REVIEW_PROFILES = f"""{_REVIEW_RELEVANCY_CTE}
SELECT row_no, review_id, owned_ratio, reviewed_ratio, author_class, profile FROM rated
"""

REVIEW_RELEVANCY = f"""{_REVIEW_RELEVANCY_CTE}
SELECT row_no, review_id, app_name, time_signal, comment_signal, playtime_signal, relevancy FROM rated
"""

PROFILE_MEAN_RELEVANCY = f"""{_REVIEW_RELEVANCY_CTE}
SELECT profile, count(*) AS total_reviews, count(DISTINCT app_name) AS apps, avg(relevancy) AS profile_relevancy
FROM rated GROUP BY profile
"""

PROFILE_ACROSS_APPS = f"""{_REVIEW_RELEVANCY_CTE}
SELECT DISTINCT ON (profile, app_name) profile, app_name, count(*) OVER pair AS total_reviews,
    avg(relevancy) OVER pair AS pair_relevancy, avg(relevancy) OVER (PARTITION BY profile) AS profile_relevancy,
    avg(relevancy) OVER (PARTITION BY app_name) AS app_relevancy
FROM rated WINDOW pair AS (PARTITION BY profile, app_name)
"""

MOST_RELEVANT_REVIEWS_EVERY_APP = f"""{_REVIEW_RELEVANCY_CTE},
distinct_reviews AS (
    SELECT *, round(relevancy, 9) AS comparable FROM rated
    WHERE app_name NOTNULL AND review_id NOTNULL AND recommended NOTNULL
    QUALIFY row_number() OVER (PARTITION BY app_name, recommended, review_id ORDER BY comparable DESC, row_no) = 1)
SELECT app_name, recommended,
    row_number() OVER (PARTITION BY app_name, recommended ORDER BY comparable DESC, row_no)::INT AS hit_rank,
    review_id, row_no, relevancy, review
FROM distinct_reviews QUALIFY hit_rank <= 5
"""

SCORE_RELEVANCY_CORRELATION = f"""{_REVIEW_RELEVANCY_CTE}
SELECT app_name, count(*) AS total_reviews, avg(score) AS avg_score, avg(relevancy) AS avg_relevancy,
    CASE WHEN count(*) >= 3 AND max(score) - min(score) >= 1e-6 AND max(relevancy) - min(relevancy) >= 1e-6
        THEN corr(score, relevancy) END AS correlation
FROM (SELECT *, {SCORE} AS score FROM rated) GROUP BY app_name
"""
