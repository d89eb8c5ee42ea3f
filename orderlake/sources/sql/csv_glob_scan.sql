-- Lines that are not well quoted have no defined fields and may differ from Spark's reading.
-- needs: landed_lines
SELECT
    fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_date, fields[4] AS canal,
    fields[5] AS flag_promo_pedido, fields[6] AS order_net_amount, fields[7] AS order_gross_amount,
    file_name AS source_file
FROM landed_lines
WHERE entity = 'orders_header' AND NOT is_header
