-- One row per table the refresh writes, with the rows written.
WITH ranked_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY user_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST,
                 status NULLS FIRST, order_date NULLS FIRST) AS survivor_rank
    FROM shop_orders
),
trimmed_orders AS (
    SELECT order_id, user_id, product_id, status, order_date,
           regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amount_text
    FROM ranked_orders WHERE survivor_rank = 1
),
silver_orders AS (
    SELECT order_id, user_id, product_id,
           CASE WHEN regexp_matches(amount_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(amount_text AS DOUBLE)
                WHEN regexp_matches(lower(amount_text), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_matches(lower(amount_text), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
                WHEN regexp_matches(lower(amount_text), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE)
           END AS amount,
           status, CAST(order_date AS DATE) AS order_date
    FROM trimmed_orders
    WHERE CASE WHEN regexp_matches(amount_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(amount_text AS DOUBLE)
               WHEN regexp_matches(lower(amount_text), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
               WHEN regexp_matches(lower(amount_text), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
               WHEN regexp_matches(lower(amount_text), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE)
          END > 0
),
messages AS (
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
engagement AS (
    SELECT product_id,
           CAST(count(*) FILTER (WHERE action = 'view_item') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS added_to_cart,
           CAST(count(*) FILTER (WHERE action = 'checkout') AS BIGINT) AS checkouts
    FROM silver_events GROUP BY product_id
),
daily AS (SELECT order_date, status FROM silver_orders GROUP BY order_date, status)
SELECT 'silver' AS layer, 'orders' AS table_name, CAST(count(*) AS BIGINT) AS rows, 'written' AS status FROM silver_orders
UNION ALL SELECT 'gold', 'daily_sales', CAST(count(*) AS BIGINT), 'written' FROM daily
UNION ALL SELECT 'warehouse', 'gold_daily_sales', CAST(count(*) AS BIGINT), 'written' FROM daily
UNION ALL SELECT 'silver', 'events', CAST(count(*) AS BIGINT), 'written' FROM silver_events
UNION ALL SELECT 'gold', 'product_engagement', CAST(count(*) AS BIGINT), 'written' FROM engagement
UNION ALL SELECT 'warehouse', 'gold_product_engagement', CAST(count(*) AS BIGINT), 'written' FROM engagement
