-- needs: clean_orders
FROM clean_orders WHERE canal = 'tradicional'
