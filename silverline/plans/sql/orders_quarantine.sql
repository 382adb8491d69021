-- Every source order row that does not reach silver, with the reason.
WITH ranked_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY user_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST,
                 status NULLS FIRST, order_date NULLS FIRST) AS survivor_rank
    FROM shop_orders
),
valued AS (
    SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t FROM ranked_orders
),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
                   WHEN regexp_matches(lower(t), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE) END AS v
    FROM valued
)
SELECT order_id, user_id, product_id, amount, status, order_date,
       CASE WHEN survivor_rank > 1 THEN 'duplicate'
            WHEN amount IS NULL THEN 'amount_null'
            WHEN v IS NULL THEN 'amount_unparsable'
            ELSE 'amount_not_positive' END AS reason
FROM parsed WHERE survivor_rank > 1 OR amount IS NULL OR v IS NULL OR NOT (v > 0)
