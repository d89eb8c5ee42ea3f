-- needs: clean_orders
SELECT order_id, customer_id, order_date, canal, flag_promo_pedido FROM clean_orders
