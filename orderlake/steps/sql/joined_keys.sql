-- needs: fact_order_line
SELECT order_id, line_id, customer_id, product_id, qty_units FROM fact_order_line
