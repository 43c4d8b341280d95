"""DuckDB SQL equivalents of the ``plans.clusters`` queries that do not fit a model."""

from reviewscope.plans.common_sql import (
    CANDIDATES_CTE,
    assigned_cte,
    embedded_cte,
    relevancy_cte,
    squared_distance,
)

_MEAN_VECTOR = "[" + ", ".join(f"avg(vector[{i}])" for i in range(1, 26)) + "]"

_INDEX_CENTROIDS_CTE = f"""
WITH {embedded_cte("indexed_reviews", "review_id", "review_text")},
centroids AS (SELECT cluster_id, {_MEAN_VECTOR} AS centroid FROM embedded GROUP BY cluster_id),
placed AS (
    SELECT *, {squared_distance("vector", "centroid")} AS to_centroid
    FROM embedded JOIN centroids USING (cluster_id))"""

ASSIGN_NEAREST_CENTRE = f"""
WITH {CANDIDATES_CTE}, {assigned_cte("candidates", "row_no")}
SELECT row_no, review_id, centre_id, squared_distance FROM reviews LEFT JOIN assigned USING (row_no)
"""

AUTHOR_CLASS_CLUSTER_MIX = f"""
WITH {CANDIDATES_CTE}, {assigned_cte("candidates", "row_no")}, {relevancy_cte("reviews")}
SELECT author_class, centre_id, count(*) AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY author_class) AS class_share
FROM assigned JOIN rated USING (row_no) GROUP BY author_class, centre_id
"""

INDEX_CLUSTER_CENTROIDS = f"""{_INDEX_CENTROIDS_CTE}
SELECT cluster_id, count(*) AS doc_count, count(*) FILTER (known_count = 0) AS docs_without_known, centroid,
    if(avg(to_centroid) < 1e-12, 0, avg(to_centroid)) AS spread
FROM placed GROUP BY cluster_id, centroid
"""

CLUSTER_REPRESENTATIVES = f"""{_INDEX_CENTROIDS_CTE}
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY round(to_centroid, 9), review_id)::INT AS hit_rank,
    review_id, if(to_centroid < 1e-12, 0, to_centroid) AS squared_distance, review_text
FROM placed QUALIFY hit_rank <= 5
"""

CLUSTER_REASSIGNMENT_MATRIX = f"""{_INDEX_CENTROIDS_CTE},
moved AS (
    SELECT cluster_id, list_min(list_transform(every, lambda c:
        {{'distance': round({squared_distance("vector", "c.centroid")}, 9), 'id': c.cluster_id}})) AS nearest
    FROM (SELECT *, (SELECT list(centroids) FROM centroids) AS every FROM embedded))
SELECT cluster_id, nearest.id AS nearest_cluster_id, count(*) AS doc_count,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS cluster_share
FROM moved GROUP BY 1, 2
"""
