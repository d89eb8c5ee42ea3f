WITH daily AS (
    SELECT product_id, CAST(delivered_at AS DATE) AS valid_from, list_price
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (delivered_at)), ''), delivered_at FROM products)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, CAST(delivered_at AS DATE)
        ORDER BY file_name DESC, product_name DESC NULLS LAST, product_category DESC NULLS LAST,
                 brand DESC NULLS LAST, list_price DESC NULLS LAST
    ) = 1
),
versions AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER by_day = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER by_day
)
SELECT
    product_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    list_price,
    valid_to IS NULL AS is_current
FROM versions
