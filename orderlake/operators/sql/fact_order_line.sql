-- needs: clean_orders, clean_lines
SELECT o.*, l.* EXCLUDE (order_id, source_file)
FROM clean_orders AS o
LEFT JOIN clean_lines AS l ON l.order_id = o.order_id
