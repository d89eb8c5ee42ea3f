-- needs: typed_orders
SELECT * EXCLUDE (delivered_at) FROM typed_orders WHERE order_net_amount > 0
