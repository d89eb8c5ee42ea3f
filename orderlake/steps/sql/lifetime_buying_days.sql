-- needs: clean_orders
SELECT customer_id, count(DISTINCT order_date) AS buying_days
FROM clean_orders
GROUP BY customer_id
