-- needs: fact_order_line, anchor_date
WITH sold AS (
    SELECT years_back, product_category, product_id,
           sum(line_net_amount) AS sales, sum(qty_units) AS units
    FROM fact_order_line, (
        SELECT years_back, anchor_date - to_months(12 * years_back) AS last_day
        FROM anchor_date, (VALUES (0), (1)) AS periods(years_back)
    )
    WHERE canal = 'tradicional' AND product_id IS NOT NULL AND line_net_amount > 0
      AND order_date > last_day - INTERVAL 3 MONTH AND order_date <= last_day
    GROUP BY ALL
),
categories AS (
    SELECT
        coalesce(b.product_category, c.product_category) AS product_category,
        coalesce(sum(b.sales), 0) AS base_sales,
        coalesce(sum(c.sales), 0) AS current_sales,
        coalesce(sum(b.sales) FILTER (c.sales IS NULL), 0) AS lost_sales,
        coalesce(sum(c.sales) FILTER (b.sales IS NULL), 0) AS new_sales,
        sum(c.units) FILTER (b.sales > 0) / sum(b.units) FILTER (c.sales > 0) AS volume_index,
        sum(c.sales) FILTER (b.sales > 0) / sum(c.units * b.sales / b.units) AS price_index
    FROM (FROM sold WHERE years_back = 1) AS b
    FULL JOIN (FROM sold WHERE years_back = 0) AS c
        ON c.product_id = b.product_id
       AND c.product_category IS NOT DISTINCT FROM b.product_category
    GROUP BY 1
)
SELECT *, (current_sales - new_sales) / (base_sales - lost_sales) / volume_index / price_index
    AS mix_index
FROM categories
