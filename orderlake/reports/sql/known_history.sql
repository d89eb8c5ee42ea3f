-- The traditional channel's dated orders of known customers.
-- needs: clean_orders
SELECT * FROM clean_orders
WHERE canal = 'tradicional' AND order_date IS NOT NULL AND customer_id IS NOT NULL
