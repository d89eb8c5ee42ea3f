-- The clean orders, each with the number of its valid copies.
-- needs: ranked_orders
SELECT * EXCLUDE (delivered_at, copy_rank), count(*) OVER (PARTITION BY order_id) AS copy_count
FROM ranked_orders
QUALIFY copy_rank = 1
