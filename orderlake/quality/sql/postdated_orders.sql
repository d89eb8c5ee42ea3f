-- needs: clean_orders, anchor_date
SELECT
    order_id, order_date, source_file, delivered_on, order_date = (FROM anchor_date) AS sets_anchor
FROM clean_orders
JOIN (
    SELECT file_name AS source_file, CAST(max(delivered_at) AS DATE) AS delivered_on
    FROM orders_header
    GROUP BY file_name
) USING (source_file)
WHERE order_date > delivered_on
