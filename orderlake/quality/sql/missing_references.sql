-- needs: clean_orders, clean_lines, dim_customer, dim_product
SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'order_without_lines' AS check_name, order_id AS key_value
    FROM clean_orders ANTI JOIN clean_lines USING (order_id)
    UNION ALL
    SELECT 'line_without_order', order_id FROM clean_lines ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'unknown_customer', customer_id
    FROM clean_orders ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'unknown_product', product_id FROM clean_lines ANTI JOIN dim_product USING (product_id)
)
GROUP BY ALL
