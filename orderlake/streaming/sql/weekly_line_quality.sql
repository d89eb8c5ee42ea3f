SELECT
    CAST(date_trunc('week', delivered_at) AS DATE) AS week_start,
    count(*) AS row_count,
    count(*) FILTER ((numbers[1] > 0) IS NOT true) AS invalid_rows,
    count(*) FILTER (
        list_count(numbers) < len([text FOR text IN texts IF text <> ''])
        OR (promo_flag <> '' AND NOT (regexp_full_match(promo_flag, ' *[+-]?\d+ *')
                                      AND try_cast(trim(promo_flag) AS INTEGER) IS NOT NULL))
    ) AS unreadable_rows,
    count(*) FILTER (
        (product_id <> '' AND product_id IN (SELECT product_id FROM products)) IS NOT true
    ) AS unknown_product_rows
FROM (
    SELECT
        *,
        [qty_units, unit_price, discount_amount, line_net_amount, order_net_amount_replicated]
            AS texts,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(trim(text) AS DOUBLE))
                 THEN try_cast(trim(text) AS DOUBLE) END
            FOR text IN texts
        ] AS numbers
    FROM orders_detail
)
GROUP BY ALL
