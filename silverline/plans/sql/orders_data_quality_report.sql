-- One row per kind of dirt in the source orders table.
WITH parsed AS (
    SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t FROM shop_orders
),
valued AS (
    SELECT *, CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE) END AS v
    FROM parsed
),
groups AS (
    SELECT order_id, user_id, product_id, amount, status, order_date, count(*) AS copies
    FROM shop_orders GROUP BY ALL
),
ids AS (SELECT order_id, count(*) AS variants FROM groups WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM shop_orders
UNION ALL SELECT 'distinct_order_ids', CAST(count(*) AS BIGINT) FROM ids
UNION ALL SELECT 'null_order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'exact_copy_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM groups
UNION ALL SELECT 'conflicting_ids', CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) FROM ids
UNION ALL SELECT 'amount_null', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM valued
UNION ALL SELECT 'amount_unparsable', CAST(count(*) FILTER (WHERE amount IS NOT NULL AND v IS NULL) AS BIGINT) FROM valued
UNION ALL SELECT 'amount_not_positive', CAST(count(*) FILTER (WHERE NOT isnan(v) AND v <= 0) AS BIGINT) FROM valued
UNION ALL SELECT 'amount_not_finite', CAST(count(*) FILTER (WHERE isnan(v) OR isinf(v)) AS BIGINT) FROM valued
UNION ALL SELECT 'status_other', CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'failed')) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_date_null', CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'user_missing', CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users)) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'user_null', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM shop_orders
