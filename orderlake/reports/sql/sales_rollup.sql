-- needs: fact_order_line, dim_customer, dim_product
WITH lines AS (
    SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           sales_zone, brand, line_net_amount
    FROM fact_order_line
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_product USING (product_id)
    WHERE qty_units IS NOT NULL
)
SELECT
    coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
        CASE WHEN grouping(sales_zone) = 0 THEN 'sales_zone' END,
        CASE WHEN grouping(brand) = 0 THEN 'brand' END), ''), 'total') AS grouped_by,
    order_month,
    sales_zone,
    brand,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_net_amount), 0) AS net_sales
FROM lines
GROUP BY CUBE (order_month, sales_zone, brand)
HAVING count(*) > 0
