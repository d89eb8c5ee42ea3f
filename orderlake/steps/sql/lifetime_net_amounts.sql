-- needs: clean_orders
SELECT customer_id, sum(order_net_amount) AS net_amount
FROM clean_orders
GROUP BY customer_id
