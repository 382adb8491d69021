-- Revenue and order count per day, product and status.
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
)
SELECT order_date, product_id, status, sum(amount) AS revenue, CAST(count(order_id) AS BIGINT) AS orders
FROM silver_orders GROUP BY order_date, product_id, status
