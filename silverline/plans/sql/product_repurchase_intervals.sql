-- Per product: repeat buyers and the mean days between their consecutive order days.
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
days AS (
    SELECT DISTINCT user_id, product_id, order_date FROM silver_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT user_id, product_id,
           order_date - lag(order_date) OVER (PARTITION BY user_id, product_id ORDER BY order_date) AS gap
    FROM days
),
pairs AS (
    SELECT user_id, product_id, avg(gap) AS gap FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, CAST(count(*) AS BIGINT) AS repeat_buyers, avg(gap) AS mean_gap_days
FROM pairs GROUP BY product_id
