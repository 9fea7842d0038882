"""DuckDB SQL reference queries for the ranking jobs."""

from stallsight.plans.recommendations_sql import CATEGORY_AFFINITY_SQL
from stallsight.plans.site_sql import (
    LABELLED_LISTINGS_SQL,
    LISTING_VECTORS_SQL,
    VECTOR_QUERIES_SQL,
    squared_distance_sql,
    tokens_sql,
)

PERSONALIZED_RANKING_SQL = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(adjusted_distance, 6), product_id))::INTEGER AS rank,
       product_id, distance, affinity, adjusted_distance
FROM (
    SELECT request_id, product_id, distance, coalesce(liked.affinity, 0) AS affinity,
           distance / (1 + coalesce(liked.affinity, 0)) AS adjusted_distance
    FROM (
        SELECT request_id, user_id, product_id, label, {squared_distance_sql("query_vector", "embedding")} AS distance
        FROM ({VECTOR_QUERIES_SQL}), ({LISTING_VECTORS_SQL})
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 6), product_id) <= 20
    )
    LEFT JOIN ({CATEGORY_AFFINITY_SQL}) liked USING (user_id, label)
)
QUALIFY rank <= 5
"""

IMPRESSION_FEATURES_SQL = f"""
WITH listings AS ({LABELLED_LISTINGS_SQL}),
     visits AS (
         SELECT DISTINCT event_id, user_id, product_id, label, received_at FROM interactions
         JOIN listings USING (product_id)
     ),
     shown AS (
         SELECT DISTINCT request_id, slot, product_id, clicked, requested_at, user_id, label,
                list_sort(list_distinct({tokens_sql("query_text")})) AS asked, {tokens_sql("product_name")} AS named
         FROM search_impressions JOIN search_requests USING (request_id) JOIN listings USING (product_id)
     )
SELECT request_id, slot, product_id, clicked,
       coalesce(len(list_filter(asked, lambda word: list_contains(named, word))) / nullif(len(asked), 0), 0)
           AS text_overlap,
       {squared_distance_sql("query_vector", "embedding")} AS distance,
       (
           SELECT count(*) FROM visits WHERE visits.product_id = shown.product_id AND received_at < requested_at
       ) AS popularity,
       coalesce(
           (
               SELECT avg((visits.label = shown.label)::DOUBLE) FROM visits
               WHERE visits.user_id = shown.user_id AND received_at < requested_at
           ), 0
       ) AS affinity
FROM shown
LEFT JOIN ({VECTOR_QUERIES_SQL}) USING (request_id)
LEFT JOIN ({LISTING_VECTORS_SQL}) USING (product_id)
"""

RANKING_QUALITY_SQL = """
SELECT endpoint, count(*) AS requests, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       avg(coalesce(1 / first_click, 0)) AS mrr,
       avg(coalesce(gain, 0) / list_sum(list_transform(range(least(clicks, 5)), lambda place: 1 / log2(place + 2))))
           AS ndcg_at_5
FROM (
    SELECT endpoint, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
           min(slot) FILTER (clicked) AS first_click,
           sum(1 / log2(slot + 1)) FILTER (clicked AND slot <= 5) AS gain
    FROM (
        SELECT DISTINCT request_id, endpoint, slot, clicked FROM search_impressions
        JOIN search_requests USING (request_id)
    )
    GROUP BY endpoint, request_id
)
GROUP BY endpoint
"""

_PROPENSITY_ITERATION_SQL = """
weights_{next} AS MATERIALIZED (
    SELECT slot, coalesce(count(*) FILTER (clicked) / nullif(sum(appeal), 0), 0) AS weight
    FROM results JOIN (
        SELECT product_id, coalesce(count(*) FILTER (clicked) / nullif(sum(weight), 0), 0) AS appeal
        FROM results JOIN weights_{last} USING (slot) GROUP BY product_id
    ) USING (product_id)
    GROUP BY slot
)"""

POSITION_PROPENSITIES_SQL = f"""
WITH results AS MATERIALIZED (
    SELECT DISTINCT * FROM search_impressions SEMI JOIN search_requests USING (request_id) WHERE clicked IS NOT NULL
),
weights_0 AS (SELECT DISTINCT slot, 1e0 AS weight FROM results),
{",".join(_PROPENSITY_ITERATION_SQL.format(last=i, next=i + 1) for i in range(10))}
SELECT slot, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
       weight / (SELECT min_by(weight, slot) FROM weights_10 WHERE weight > 0) AS propensity
FROM results JOIN weights_10 USING (slot)
GROUP BY slot, weight
"""
