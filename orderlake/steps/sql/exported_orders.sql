-- needs: clean_orders
FROM clean_orders
