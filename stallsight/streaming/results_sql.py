"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from stallsight.plans.metrics_sql import SAMPLE_LOSSES_SQL
from stallsight.plans.search_sql import SIMILAR_LISTINGS_SQL
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL, LISTING_VECTORS_SQL

INTERACTION_HISTORY_SQL = """
SELECT DISTINCT event_id, user_id, product_id, event_type, event_time, received_at,
       make_timestamp(epoch_us(event_time))::DATE AS event_date
FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
"""

DAILY_COUNTS_SQL = f"""
SELECT event_date, user_id, product_id, count(*) AS events, max(event_time) AS last_event_time
FROM ({INTERACTION_HISTORY_SQL})
WHERE received_at <= event_time + INTERVAL 24 HOURS
GROUP BY ALL
"""

_TIMELY_EVENTS_SQL = f"FROM ({INTERACTION_HISTORY_SQL}) WHERE received_at <= event_time + INTERVAL 24 HOURS"

_SESSIONIZE_SQL = """
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT product_id) AS products, first(product_id ORDER BY event_time, event_id) AS first_product,
       last(product_id ORDER BY event_time, event_id) AS last_product
FROM (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS number
    FROM (
        SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order AS pause FROM counting
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
    )
)
GROUP BY user_id, number
"""

BROWSING_SESSIONS_SQL = f"WITH counting AS ({_TIMELY_EVENTS_SQL}) {_SESSIONIZE_SQL}"

FINISHED_SESSIONS_SQL = f"""
WITH counting AS ({_TIMELY_EVENTS_SQL} AND event_time <= received_at + INTERVAL 1 HOUR)
SELECT * EXCLUDE products FROM ({_SESSIONIZE_SQL})
WHERE epoch_us(session_end) + 30 * 60e6 <= (SELECT max(epoch_us(event_time)) // 1000 * 1000 - 90001e6 FROM counting)
"""

DECAYED_AFFINITY_SQL = f"""
SELECT user_id, label, as_of, sum(faded) AS weight, sum(faded) / sum(sum(faded)) OVER (PARTITION BY user_id) AS affinity
FROM (
    SELECT user_id, label, max(event_time) OVER (PARTITION BY user_id) AS as_of,
           pow(0.5, (epoch_us(as_of) - epoch_us(event_time)) / (7 * 86400e6)) AS faded
    FROM ({INTERACTION_HISTORY_SQL}) JOIN ({LABELLED_LISTINGS_SQL}) USING (product_id)
)
GROUP BY user_id, label, as_of
"""

RECENT_PRODUCTS_SQL = f"""
SELECT user_id, list(product_id ORDER BY event_time DESC, event_id DESC)[:10] AS recent_products,
       max(event_time) AS last_event_time
FROM (
    SELECT * FROM ({INTERACTION_HISTORY_SQL})
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_id DESC) = 1
)
GROUP BY user_id
"""

LIVE_RECOMMENDATIONS_SQL = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY old_rank))::INTEGER AS rank, anchor_id, product_id,
       distance
FROM (
    SELECT user_id, product_id AS anchor_id, similar_id AS product_id, rank AS old_rank, distance
    FROM (
        SELECT user_id, product_id
        FROM ({INTERACTION_HISTORY_SQL}) JOIN ({LISTING_VECTORS_SQL}) USING (product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
    )
    JOIN ({SIMILAR_LISTINGS_SQL}) USING (product_id)
)
ANTI JOIN interactions USING (user_id, product_id)
"""

TRAINING_PROGRESS_SQL = f"""
SELECT run_id, split, epoch, max(batch_no) AS last_batch, count(*) AS samples, avg(loss) AS loss,
       avg((predicted_label = label)::DOUBLE) AS accuracy
FROM ({SAMPLE_LOSSES_SQL})
GROUP BY run_id, split, epoch
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, split)
"""
