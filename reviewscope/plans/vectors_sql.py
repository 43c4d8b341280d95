"""DuckDB SQL equivalents of the queries in ``plans.vectors``."""

from reviewscope.plans.common_sql import CANDIDATES_CTE, embedded_cte, tokens_sql

REVIEW_TOKENS = rf"""
WITH {CANDIDATES_CTE}
SELECT row_no, review_id, regexp_replace(review, '[,\t]', ' ', 'g') AS clean_text,
    {tokens_sql("clean_text")} AS tokens
FROM candidates
"""

REVIEW_VECTORS = f"""
WITH {CANDIDATES_CTE}, {embedded_cte("candidates", "row_no", "review")}
SELECT row_no, review_id, token_count, known_count, vector FROM embedded
"""

VOCABULARY_COVERAGE = f"""
WITH uses AS (
    SELECT *, token IN (SELECT token FROM word_vectors) AS known
    FROM (SELECT row_no, unnest({tokens_sql("review")}) AS token FROM reviews))
SELECT language, count(DISTINCT row_no) AS total_reviews,
    total_reviews - count(DISTINCT row_no) FILTER (known) AS reviews_without_known,
    count(token) AS token_count, count(token) FILTER (known) AS known_count,
    count(DISTINCT token) AS distinct_tokens, count(DISTINCT token) FILTER (known) AS distinct_known,
    known_count / nullif(token_count, 0) AS known_share
FROM reviews LEFT JOIN uses USING (row_no) GROUP BY language
"""

MISSING_VOCABULARY = f"""
WITH {CANDIDATES_CTE}
SELECT token, count(*) AS occurrences, count(DISTINCT row_no) AS review_rows, count(DISTINCT app_id) AS apps
FROM (SELECT *, unnest({tokens_sql("review")}) AS token FROM candidates) ANTI JOIN word_vectors USING (token)
GROUP BY token
"""
