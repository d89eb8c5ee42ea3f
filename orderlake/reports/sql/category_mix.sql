-- needs: recent_lines
WITH mix AS (
    SELECT
        customer_id,
        product_category,
        count(DISTINCT order_id) AS order_count,
        sum(qty_units) AS units,
        coalesce(sum(line_net_amount), 0) AS net_sales
    FROM recent_lines
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(net_sales) OVER c > 0 THEN net_sales / sum(net_sales) OVER c END AS share
FROM mix
WINDOW c AS (PARTITION BY customer_id)
