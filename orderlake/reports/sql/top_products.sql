-- needs: recent_lines, dim_product
WITH sold AS (
    SELECT
        product_category,
        product_id,
        coalesce(sum(line_net_amount), 0) AS net_sales,
        sum(qty_units) AS units,
        count(DISTINCT customer_id) AS customer_count
    FROM recent_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    sold.product_category,
    CAST(row_number() OVER (
        PARTITION BY sold.product_category ORDER BY round(net_sales, 2) DESC, product_id
    ) AS INTEGER) AS sales_rank,
    product_id,
    product_name,
    net_sales,
    units,
    customer_count
FROM sold
LEFT JOIN dim_product USING (product_id)
QUALIFY sales_rank <= 10
