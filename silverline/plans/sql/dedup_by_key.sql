-- One source row per order id, the smallest copy kept.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY user_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST,
                 status NULLS FIRST, order_date NULLS FIRST) AS survivor_rank
    FROM shop_orders
)
SELECT * EXCLUDE (survivor_rank) FROM ranked WHERE survivor_rank = 1
