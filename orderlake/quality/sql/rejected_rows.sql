-- needs: typed_orders, typed_lines, ranked_orders, ranked_lines
SELECT 'orders_header' AS table_name, order_id, CAST(NULL AS VARCHAR) AS line_id,
       source_file AS file_name, order_net_amount AS measure,
       CASE WHEN measure IS NULL THEN 'no_measure' ELSE 'not_positive' END AS reason
FROM typed_orders WHERE order_net_amount IS NULL OR order_net_amount <= 0
UNION ALL
SELECT 'orders_header', order_id, NULL, source_file, order_net_amount, 'duplicate'
FROM ranked_orders WHERE copy_rank > 1
UNION ALL
SELECT 'orders_detail', order_id, line_id, source_file, qty_units,
       CASE WHEN qty_units IS NULL THEN 'no_measure' ELSE 'not_positive' END
FROM typed_lines WHERE qty_units IS NULL OR qty_units <= 0
UNION ALL
SELECT 'orders_detail', order_id, line_id, source_file, qty_units,
       CASE WHEN copy_rank > 1 THEN 'duplicate' ELSE 'orphan' END
FROM ranked_lines AS l
WHERE copy_rank > 1 OR NOT EXISTS (FROM ranked_orders AS o WHERE o.order_id = l.order_id)
