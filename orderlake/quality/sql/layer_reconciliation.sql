-- needs: typed_orders, typed_lines, clean_orders, clean_lines, dim_customer, dim_product
WITH delivered AS (
    SELECT 'orders_header' AS table_name, source_file AS file_name, order_net_amount > 0 AS valid
    FROM typed_orders
    UNION ALL SELECT 'orders_detail', source_file, qty_units > 0 FROM typed_lines
    UNION ALL SELECT 'customers', file_name, true FROM customers
    UNION ALL SELECT 'products', file_name, true FROM products
),
kept AS (
    SELECT 'orders_header' AS table_name, source_file AS file_name FROM clean_orders
    UNION ALL SELECT 'orders_detail', source_file FROM clean_lines
    UNION ALL SELECT 'customers', source_file FROM dim_customer
    UNION ALL SELECT 'products', source_file FROM dim_product
)
SELECT
    table_name,
    file_name,
    count(*) AS raw_rows,
    count(*) FILTER (valid IS NOT true) AS invalid_rows,
    count(*) FILTER (valid) - coalesce(max(winners), 0) AS duplicate_rows,
    coalesce(max(winners), 0) AS kept_rows
FROM delivered
LEFT JOIN (SELECT *, count(*) AS winners FROM kept GROUP BY table_name, file_name)
    USING (table_name, file_name)
GROUP BY table_name, file_name
