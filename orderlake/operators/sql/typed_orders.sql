-- Every raw order header, typed. Empty and unreadable text is null.
WITH parsed AS (
    SELECT
        * EXCLUDE (order_net_amount, order_gross_amount),
        CASE WHEN regexp_full_match(
                      COLUMNS('_amount$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(trim(COLUMNS('_amount$')) AS DOUBLE))
             THEN try_cast(trim(COLUMNS('_amount$')) AS DOUBLE) END
    FROM orders_header
)
SELECT
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    CASE WHEN regexp_full_match(order_date, '(?s) *\d{4}-\d\d-\d\d([T ].*)?')
          AND ltrim(order_date, ' ') NOT LIKE '0000%'
         THEN try_cast(left(ltrim(order_date, ' '), 10) AS DATE) END AS order_date,
    nullif(canal, '') AS canal,
    CASE WHEN regexp_full_match(flag_promo_pedido, ' *[+-]?\d+ *')
         THEN try_cast(trim(flag_promo_pedido) AS INTEGER) END AS flag_promo_pedido,
    order_net_amount,
    order_gross_amount,
    file_name AS source_file,
    delivered_at
FROM parsed
