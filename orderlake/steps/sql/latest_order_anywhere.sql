-- needs: clean_orders
SELECT customer_id, max(order_date) AS latest_date
FROM clean_orders
GROUP BY customer_id
