-- needs: clean_orders
SELECT max(order_date) AS anchor_date FROM clean_orders
