-- Completed-order buyers per day split into first-time and returning.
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
buyer_days AS (
    SELECT DISTINCT user_id, order_date FROM silver_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
),
first_days AS (SELECT user_id, min(order_date) AS first_day FROM buyer_days GROUP BY user_id)
SELECT b.order_date, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE b.order_date = f.first_day) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE b.order_date <> f.first_day) AS BIGINT) AS returning_buyers
FROM buyer_days b JOIN first_days f USING (user_id) GROUP BY b.order_date
