-- Every source order with a date and a parsed amount.
WITH derived AS (
    SELECT order_id, user_id, product_id,
           CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE)
                WHEN regexp_matches(lower(t), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_matches(lower(t), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
                WHEN regexp_matches(lower(t), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE) END AS amount,
           status, CAST(order_date AS DATE) AS order_date
    FROM (SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t FROM shop_orders) s
)
SELECT * FROM derived
