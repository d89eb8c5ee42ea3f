-- needs: ranked_orders
SELECT * EXCLUDE (delivered_at, copy_rank) FROM ranked_orders WHERE copy_rank = 1
