-- needs: previous_order_date
SELECT customer_id, avg(gap_days) AS mean_gap FROM previous_order_date GROUP BY customer_id
