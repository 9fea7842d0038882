"""DuckDB reference queries for the user preference and recommendation jobs."""

from stallsight.plans.site_sql import (
    LABELLED_LISTINGS_SQL,
    LISTING_VECTORS_SQL,
    squared_distance_sql,
)

CATEGORY_AFFINITY_SQL = f"""
SELECT user_id, label, root_category, count(DISTINCT event_id) AS events, count(DISTINCT product_id) AS products,
       count(DISTINCT event_id) / sum(count(DISTINCT event_id)) OVER (PARTITION BY user_id) AS affinity,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT event_id) DESC, label))::INTEGER AS rank
FROM interactions JOIN ({LABELLED_LISTINGS_SQL}) USING (product_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, label, root_category
"""

POSITIVE_INTERACTIONS_SQL = f"""
SELECT DISTINCT user_id, product_id
FROM interactions JOIN ({LABELLED_LISTINGS_SQL}) USING (product_id)
WHERE user_id IS NOT NULL AND event_type IN ('save', 'message', 'offer')
"""

RELATED_LISTINGS_SQL = f"""
WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS users FROM ({POSITIVE_INTERACTIONS_SQL}))
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, related_id))::INTEGER AS rank,
       related_id, shared_users, similarity
FROM (
    SELECT one.product_id, other.product_id AS related_id, count(*) AS shared_users,
           count(*) / sqrt(one.users * other.users) AS similarity
    FROM wanted one JOIN wanted other ON other.user_id = one.user_id AND other.product_id <> one.product_id
    GROUP BY one.product_id, other.product_id, one.users, other.users
)
QUALIFY rank <= 5
"""

CONTENT_RECOMMENDATIONS_SQL = f"""
WITH means AS ({LISTING_VECTORS_SQL}),
     seen AS (SELECT DISTINCT user_id, product_id FROM interactions WHERE user_id IS NOT NULL),
     profiles AS (
         SELECT user_id, list(mean ORDER BY place) AS profile
         FROM (
             SELECT user_id, place, sum(value) / count(*) AS mean
             FROM (
                 SELECT user_id, unnest(embedding) AS value, unnest(range(1000)) AS place FROM seen
                 JOIN means USING (product_id)
             )
             GROUP BY user_id, place
         )
         GROUP BY user_id
     )
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 6), product_id))::INTEGER AS rank,
       product_id, distance
FROM (SELECT user_id, product_id, {squared_distance_sql("profile", "embedding")} AS distance FROM profiles, means)
ANTI JOIN seen USING (user_id, product_id)
QUALIFY rank <= 5
"""

HYBRID_RECOMMENDATIONS_SQL = f"""
WITH by_behavior AS (
         SELECT user_id, product_id, sum(similarity) / max(sum(similarity)) OVER (PARTITION BY user_id) AS share
         FROM (
             SELECT user_id, related_id AS product_id, similarity
             FROM ({POSITIVE_INTERACTIONS_SQL}) JOIN ({RELATED_LISTINGS_SQL}) USING (product_id)
         )
         ANTI JOIN interactions USING (user_id, product_id)
         GROUP BY user_id, product_id
     ),
     by_content AS (
         SELECT user_id, product_id, (1 + min(distance) OVER (PARTITION BY user_id)) / (1 + distance) AS share
         FROM ({CONTENT_RECOMMENDATIONS_SQL})
     )
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id))::INTEGER AS rank,
       product_id, behavior_score, content_score, score
FROM (
    SELECT user_id, product_id, coalesce(by_behavior.share, 0) AS behavior_score,
           coalesce(by_content.share, 0) AS content_score,
           (behavior_score + content_score) / 2 AS score
    FROM by_behavior FULL JOIN by_content USING (user_id, product_id)
)
QUALIFY rank <= 5
"""

BACKTEST_SQL = f"""
WITH events AS (
         SELECT *, received_at > max(received_at) OVER () - INTERVAL 336 HOURS AS held_out FROM main.interactions
     ),
     interactions AS (FROM events WHERE NOT held_out),
     known AS (SELECT product_id FROM ({LABELLED_LISTINGS_SQL})),
     targets AS (
         SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user
         FROM (SELECT DISTINCT user_id, product_id FROM events JOIN known USING (product_id) WHERE held_out)
         ANTI JOIN interactions USING (user_id, product_id)
         WHERE user_id IN (SELECT user_id FROM interactions)
     ),
     judged AS (SELECT DISTINCT user_id FROM targets),
     reach AS (
         SELECT product_id, count(DISTINCT user_id) AS reached FROM interactions JOIN known USING (product_id)
         GROUP BY product_id HAVING reached > 0
     ),
     offered AS (
         SELECT 'content' AS method, user_id, product_id FROM ({CONTENT_RECOMMENDATIONS_SQL})
         UNION ALL
         SELECT 'hybrid', user_id, product_id FROM ({HYBRID_RECOMMENDATIONS_SQL})
         UNION ALL
         SELECT 'popular', user_id, product_id
         FROM (FROM judged, reach) ANTI JOIN interactions USING (user_id, product_id)
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reached DESC, product_id) <= 5
     )
SELECT method, (SELECT count(*) FROM judged) AS users, count(DISTINCT user_id) AS served,
       count(DISTINCT product_id) AS listings, count(of_user) AS hits,
       count(DISTINCT user_id) FILTER (of_user > 0) / nullif((SELECT count(*) FROM judged), 0) AS hit_rate,
       coalesce(sum(1 / of_user), 0) / nullif((SELECT count(*) FROM judged), 0) AS recall_at_5
FROM (VALUES ('content'), ('hybrid'), ('popular')) methods (method)
LEFT JOIN (FROM offered JOIN judged USING (user_id) LEFT JOIN targets USING (user_id, product_id)) USING (method)
GROUP BY method
"""
