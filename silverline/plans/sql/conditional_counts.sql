-- View, cart and checkout counts per product over bronze events.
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
)
SELECT product_id,
       CAST(count(*) FILTER (WHERE action = 'view_item') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS added_to_cart,
       CAST(count(*) FILTER (WHERE action = 'checkout') AS BIGINT) AS checkouts
FROM bronze_events GROUP BY product_id
