-- needs: clean_orders
SELECT customer_id, count(*) FILTER (flag_promo_pedido > 0) AS promo_orders
FROM clean_orders
GROUP BY customer_id
