"""DuckDB SQL equivalents of the queries in ``plans.scores``."""

from reviewscope.plans.common_sql import EXPORT_CTE, SCORE, SCORED_CTE

_COLUMNS_WITH_APP_STATS = """review_id, review AS review_text, app_id, review_score,
    avg(review_score) OVER (PARTITION BY app_id) AS app_avg_score,
    max(review_score) OVER (PARTITION BY app_id) AS app_max_score,
    count(*) OVER (PARTITION BY app_id) AS total_reviews"""

SCORE_REVIEWS_JOB = f"""
WITH {EXPORT_CTE}
SELECT line_no, {_COLUMNS_WITH_APP_STATS}
FROM (SELECT *, {SCORE} AS review_score FROM export_lines WHERE NOT is_header AND field_count >= 21)
"""

APP_SCORE_STATS = f"""
WITH {SCORED_CTE}
SELECT app_id, count(*) AS total_reviews, sum(review_score) AS score_sum, avg(review_score) AS app_avg_score,
    max(review_score) AS app_max_score
FROM scored GROUP BY app_id
"""

REVIEWS_WITH_APP_STATS = (
    f"WITH {SCORED_CTE} SELECT row_no, {_COLUMNS_WITH_APP_STATS} FROM scored"
)

# Scores are stored as integers scaled by 1e9 here, so rounding to three decimal places is exact.
_ROUNDED_SCORE_TEMPLATE = "((sign({0}) * ((2 * abs({0}) + {1} * 1000000) // (2 * {1} * 1000000)))::DECIMAL(30, 0) * 0.001)"

SCORED_EXPORT_LINES = rf"""
WITH exact AS (
    SELECT *, if(recommended, (10 + coalesce(votes_helpful, 0)::HUGEINT) * 1000000000
        + 20 * round(coalesce(author_playtime_forever, 0) * 1000000)::HUGEINT, 0) AS score
    FROM reviews),
beside AS (
    SELECT *, sum(score) OVER app AS total, max(score) OVER app AS highest, count(*) OVER app AS n
    FROM exact WINDOW app AS (PARTITION BY app_id))
SELECT row_no, concat_ws(chr(9), concat(review_id),
    concat(replace(regexp_replace(review, '[\r\n]', '', 'g'), chr(9), ' ')), concat(app_id),
    {_ROUNDED_SCORE_TEMPLATE.format("score", 1)}, {_ROUNDED_SCORE_TEMPLATE.format("total", "n")}, {_ROUNDED_SCORE_TEMPLATE.format("highest", 1)}, n) AS line
FROM beside
"""

BEST_REVIEWS_EVERY_APP = f"""
WITH {SCORED_CTE},
distinct_reviews AS (
    SELECT * FROM scored WHERE app_id NOTNULL AND review_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY round(review_score, 6) DESC, row_no) = 1)
SELECT app_id,
    row_number() OVER (PARTITION BY app_id ORDER BY round(review_score, 6) DESC, review_id)::INT AS hit_rank,
    review_id, row_no, review_score, review
FROM distinct_reviews QUALIFY hit_rank <= 10
"""

REVIEW_RANK_IN_APP = f"""
WITH {SCORED_CTE}
SELECT row_no, app_id, review_score,
    rank() OVER (PARTITION BY app_id ORDER BY round(review_score, 6) DESC) AS score_rank,
    cume_dist() OVER (PARTITION BY app_id ORDER BY round(review_score, 6)) AS score_percentile
FROM scored
"""

SCORE_WEIGHT_SWEEP = """
WITH weighted AS (
    SELECT *, unnest(['standard', 'no_playtime', 'no_votes', 'verdict_only']) AS setting,
        unnest([0.02e0, 0, 0.02e0, 0]) AS b, unnest([1e0, 1, 0, 0]) AS c
    FROM reviews WHERE app_id NOTNULL)
SELECT setting, app_id, count(*) AS total_reviews,
    avg(if(recommended, 10 + b * coalesce(author_playtime_forever, 0) + c * coalesce(votes_helpful, 0), 0))
        AS avg_score,
    rank() OVER (PARTITION BY setting ORDER BY round(avg_score, 6) DESC) AS app_rank
FROM weighted GROUP BY setting, app_id
"""

SCORES_BY_APP_AND_LANGUAGE = f"""
WITH {SCORED_CTE}
SELECT ['app_language', 'app', 'language', 'all'][grouping(app_id, language) + 1] AS grain, app_id, language,
    count(*) AS total_reviews, count(*) FILTER (recommended) AS recommended_reviews,
    avg(review_score) AS avg_score, max(review_score) AS max_score
FROM scored GROUP BY CUBE (app_id, language)
"""

APP_MONTHLY_SCORE_TREND = f"""
WITH {SCORED_CTE},
dated AS (
    SELECT *, date_trunc('month', make_timestamp(timestamp_created * 1000000))::DATE AS month_start
    FROM scored WHERE app_id NOTNULL AND timestamp_created BETWEEN 0 AND 253402300799)
SELECT DISTINCT ON (app_id, month_start) app_id, month_start, count(*) OVER this_month AS month_reviews,
    avg(review_score) OVER this_month AS month_avg_score, count(*) OVER so_far AS running_reviews,
    avg(review_score) OVER so_far AS running_avg_score, max(review_score) OVER so_far AS running_max_score
FROM dated
WINDOW this_month AS (PARTITION BY app_id, month_start), so_far AS (PARTITION BY app_id ORDER BY month_start)
"""

AUTHOR_SCORE_SUMMARY = f"""
WITH {SCORED_CTE}
SELECT author_id, count(*) AS total_reviews, count(DISTINCT app_id) AS apps, avg(review_score) AS avg_score,
    max(review_score) AS max_score, avg(review_score / nullif(app_mean, 0)) AS avg_relative_score
FROM (SELECT *, avg(review_score) OVER (PARTITION BY app_id) AS app_mean FROM scored)
WHERE author_id NOTNULL GROUP BY author_id
"""

VERDICTS_BY_PLAYTIME = f"""
WITH {SCORED_CTE},
banded AS (
    SELECT *, list_max(list_filter([0, 2, 10, 50, 200], lambda h: h * 60 <= author_playtime_at_review)) AS from_hours
    FROM scored)
SELECT app_id, from_hours, count(*) AS total_reviews, avg(recommended::INT) AS recommended_share,
    avg(review_score) AS avg_score, count(*) / sum(count(*)) OVER app AS review_share,
    sum(review_score) / nullif(sum(sum(review_score)) OVER app, 0) AS score_share
FROM banded GROUP BY app_id, from_hours WINDOW app AS (PARTITION BY app_id)
"""
