"""DuckDB reference queries for the classifier evaluation jobs."""

from stallsight.plans.datasets_sql import STRATIFIED_SPLIT_SQL
from stallsight.plans.site_sql import (
    CATEGORY_LABELS_SQL,
    VECTOR_INDEX_SQL,
    squared_distance_sql,
)

HEAD_SCORES_SQL = f"""
SELECT image_id, scores, predicted_label, confidence, root_category
FROM (
    SELECT *, (list_position(scores, list_max(scores)) - 1)::INTEGER AS predicted_label,
           1 / list_sum(list_transform(scores, lambda score: exp(score - list_max(scores)))) AS confidence
    FROM (
        SELECT image_id, list(bias + list_dot_product(weights::DOUBLE[], rectified) ORDER BY unit) AS scores
        FROM (
            SELECT image_id, list_transform(embedding, lambda value: greatest(value, 0)::DOUBLE) AS rectified
            FROM ({VECTOR_INDEX_SQL})
        )
        JOIN model_weights ON layer = 'head'
        GROUP BY image_id
    )
)
LEFT JOIN ({CATEGORY_LABELS_SQL}) ON label = predicted_label
"""

HEAD_EVALUATION_SQL = f"""
SELECT split, count(*) AS samples, count(scores) AS scored, count(scores) FILTER (label > 12) AS unknown_labels,
       avg(list_max(scores) - ln(confidence) - scores[label + 1]) AS loss,
       avg((predicted_label = label)::DOUBLE) AS accuracy
FROM ({STRATIFIED_SPLIT_SQL}) LEFT JOIN ({HEAD_SCORES_SQL}) USING (image_id)
GROUP BY split
"""

NEAREST_CENTROID_SQL = f"""
WITH embedded AS (
    SELECT image_id, split, label, embedding FROM ({STRATIFIED_SPLIT_SQL}) JOIN ({VECTOR_INDEX_SQL}) USING (image_id)
),
     centres AS (
         SELECT label AS predicted_label, list(mean ORDER BY place) AS centre
         FROM (
             SELECT label, place, sum(value::DOUBLE) / count(*) AS mean
             FROM (
                 SELECT label, unnest(embedding) AS value, unnest(range(1000)) AS place FROM embedded
                 WHERE split = 'train'
             )
             GROUP BY label, place
         )
         GROUP BY label
     )
SELECT image_id, split, label, predicted_label, {squared_distance_sql("embedding", "centre")} AS distance
FROM embedded, centres
WHERE split <> 'train'
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY round(distance, 6), predicted_label) = 1
"""
