"""Brute-force DuckDB reference queries for the exact nearest-neighbour search jobs."""

from stallsight.plans.site_sql import (
    CATEGORY_LABELS_SQL,
    LABELLED_LISTINGS_SQL,
    LATEST_VECTORS_SQL,
    LISTING_VECTORS_SQL,
    TRAINING_SET_SQL,
    VECTOR_INDEX_SQL,
    VECTOR_QUERIES_SQL,
    squared_distance_sql,
)

INVALID_VECTORS_SQL = f"""
SELECT image_id, row_pos, len(embedding)::INTEGER AS length,
       CASE WHEN embedding IS NULL THEN 'no_vector' WHEN len(embedding) <> 1000 THEN 'wrong_length'
           ELSE 'not_finite' END AS reason
FROM ({LATEST_VECTORS_SQL})
WHERE image_id NOT IN (SELECT image_id FROM ({VECTOR_INDEX_SQL}))
"""

FIRST_IMAGE_NEIGHBORS_SQL = f"""
WITH indexed AS ({VECTOR_INDEX_SQL})
SELECT query_id, (row_number() OVER (ORDER BY distance, image_id))::INTEGER AS rank, image_id, distance
FROM (
    SELECT asked.image_id AS query_id, other.image_id,
           {squared_distance_sql("asked.embedding", "other.embedding")} AS distance
    FROM (FROM indexed ORDER BY row_pos LIMIT 1) asked, indexed other
)
QUALIFY rank <= 5
"""

IMAGE_NEIGHBORS_SQL = f"""
WITH indexed AS ({VECTOR_INDEX_SQL})
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
       neighbor_id, distance
FROM (
    SELECT asked.image_id, other.image_id AS neighbor_id,
           {squared_distance_sql("asked.embedding", "other.embedding")} AS distance
    FROM indexed asked, indexed other
)
QUALIFY rank <= 5
"""

REQUEST_NEIGHBORS_SQL = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance, image_id))::INTEGER AS rank, image_id,
       distance
FROM (
    SELECT request_id, image_id, {squared_distance_sql("query_vector", "embedding")} AS distance
    FROM ({VECTOR_QUERIES_SQL}), ({VECTOR_INDEX_SQL})
)
QUALIFY rank <= 5
"""

NEIGHBOR_LISTINGS_SQL = f"""
SELECT request_id, rank, image_id, distance, product_id, product_name, price, listing.label, root_category
FROM ({REQUEST_NEIGHBORS_SQL})
LEFT JOIN ({TRAINING_SET_SQL}) USING (image_id)
LEFT JOIN ({LABELLED_LISTINGS_SQL}) listing USING (product_id)
"""

NEIGHBOR_PRECISION_SQL = f"""
WITH embedded AS (
    SELECT image_id, product_id, label, embedding FROM ({TRAINING_SET_SQL}) JOIN ({VECTOR_INDEX_SQL}) USING (image_id)
),
     nearest AS (
         SELECT asked.image_id, other.label AS neighbor_label
         FROM embedded asked JOIN embedded other ON other.product_id <> asked.product_id
         QUALIFY row_number() OVER (
             PARTITION BY asked.image_id ORDER BY {squared_distance_sql("asked.embedding", "other.embedding")},
             other.image_id
         ) <= 5
     )
SELECT label, root_category, count(DISTINCT image_id) AS samples, count(neighbor_label) AS neighbors,
       count(*) FILTER (neighbor_label = label) AS same_label, same_label / nullif(neighbors, 0) AS precision_at_5
FROM embedded LEFT JOIN nearest USING (image_id) JOIN ({CATEGORY_LABELS_SQL}) USING (label)
GROUP BY label, root_category
"""

SIMILAR_LISTINGS_SQL = f"""
WITH means AS ({LISTING_VECTORS_SQL})
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(distance, 6), similar_id))::INTEGER AS rank,
       similar_id, distance, same_label
FROM (
    SELECT asked.product_id, other.product_id AS similar_id, asked.label = other.label AS same_label,
           {squared_distance_sql("asked.embedding", "other.embedding")} AS distance
    FROM means asked JOIN means other ON other.product_id <> asked.product_id
)
QUALIFY rank <= 5
"""
