WITH bought AS (
    SELECT DISTINCT user_id, product_id FROM shop_orders
    WHERE status = 'completed' AND user_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS rank
    FROM pairs
)
SELECT product_id, rank, other_product_id, shared_buyers,
       shared_buyers / (SELECT count(*) FROM bought b WHERE b.product_id = ranked.product_id) AS share
FROM ranked WHERE rank <= 10
