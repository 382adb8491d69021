-- Users who carted each product and those who never checked it out after.
WITH messages AS (
    SELECT "topic", "partition", "offset", "timestamp" AS arrival, decode(value) AS v
    FROM event_messages
),
objects AS (
    SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT', false) AS is_object
    FROM messages
),
raw_events AS (
    SELECT "topic", "partition", "offset", arrival, is_object, obj AS v,
           json_extract_string(obj, '$.event_id') AS event_id,
           CASE WHEN json_type(obj, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obj, '$.user_id')::VARCHAR AS INTEGER) END AS user_id,
           CASE WHEN json_type(obj, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obj, '$.product_id')::VARCHAR AS INTEGER) END AS product_id,
           json_extract_string(obj, '$.action') AS action,
           json_extract_string(obj, '$.timestamp') AS ts_text
    FROM (SELECT *, CASE WHEN is_object THEN v END AS obj FROM objects) o
),
bronze_events AS (
    SELECT "topic", "partition", "offset", arrival, is_object, v,
           event_id, user_id, product_id, action,
           CASE WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_text
                                   ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS "timestamp"
    FROM raw_events
),
ranked_events AS (
    SELECT event_id, user_id, product_id, action, "timestamp",
           row_number() OVER (
               PARTITION BY event_id
               ORDER BY user_id NULLS FIRST, product_id NULLS FIRST, action NULLS FIRST,
                        "timestamp" NULLS FIRST) AS survivor_rank
    FROM bronze_events
),
silver_events AS (
    SELECT event_id, user_id, product_id, action, "timestamp",
           CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
    FROM ranked_events WHERE survivor_rank = 1
),
pairs AS (
    SELECT user_id, product_id,
           min("timestamp") FILTER (WHERE action = 'add_to_cart') AS first_cart,
           max("timestamp") FILTER (WHERE action = 'checkout') AS last_checkout
    FROM silver_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT product_id, CAST(count(*) AS BIGINT) AS carting_users,
       CAST(count(*) FILTER (WHERE last_checkout IS NULL OR last_checkout < first_cart) AS BIGINT) AS abandoning_users,
       count(*) FILTER (WHERE last_checkout IS NULL OR last_checkout < first_cart) / count(*) AS abandonment_rate
FROM pairs WHERE first_cart IS NOT NULL GROUP BY product_id
