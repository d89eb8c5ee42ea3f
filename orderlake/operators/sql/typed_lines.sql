-- Every raw order line, typed. Empty and unreadable text is null.
WITH parsed AS (
    SELECT
        order_id, line_id, product_id, product_category, promo_flag, file_name, delivered_at,
        CASE WHEN regexp_full_match(
                      COLUMNS('qty|price|amount'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(trim(COLUMNS('qty|price|amount')) AS DOUBLE))
             THEN try_cast(trim(COLUMNS('qty|price|amount')) AS DOUBLE) END
    FROM orders_detail
)
SELECT
    nullif(order_id, '') AS order_id,
    nullif(line_id, '') AS line_id,
    nullif(product_id, '') AS product_id,
    nullif(product_category, '') AS product_category,
    qty_units,
    unit_price,
    discount_amount,
    CASE WHEN regexp_full_match(promo_flag, ' *[+-]?\d+ *')
         THEN try_cast(trim(promo_flag) AS INTEGER) END AS promo_flag,
    line_net_amount,
    order_net_amount_replicated,
    file_name AS source_file,
    delivered_at
FROM parsed
