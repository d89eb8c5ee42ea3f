WITH cells AS (
    UNPIVOT (
        SELECT 'orders_header' AS table_name, file_name, order_date, flag_promo_pedido,
               order_net_amount, order_gross_amount
        FROM orders_header
        UNION ALL BY NAME
        SELECT 'orders_detail' AS table_name, file_name, qty_units, unit_price, discount_amount,
               promo_flag, line_net_amount, order_net_amount_replicated
        FROM orders_detail
    )
    ON COLUMNS(* EXCLUDE (table_name, file_name)) INTO NAME column_name VALUE raw_value
)
SELECT table_name, column_name, raw_value, count(*) AS row_count, min(file_name) AS first_file
FROM cells
WHERE raw_value <> '' AND NOT coalesce(CASE
    WHEN column_name = 'order_date' THEN
        regexp_full_match(raw_value, '(?s) *\d{4}-\d\d-\d\d([T ].*)?')
        AND ltrim(raw_value, ' ') NOT LIKE '0000%'
        AND try_cast(left(ltrim(raw_value, ' '), 10) AS DATE) IS NOT NULL
    WHEN column_name LIKE '%flag%' THEN
        regexp_full_match(raw_value, ' *[+-]?\d+ *')
        AND try_cast(trim(raw_value) AS INTEGER) IS NOT NULL
    ELSE
        regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(trim(raw_value) AS DOUBLE))
END, false)
GROUP BY ALL
