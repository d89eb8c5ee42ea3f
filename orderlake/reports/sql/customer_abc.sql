-- needs: dim_features
WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(money) OVER best_first AS through,
        sum(money) OVER () AS whole
    FROM (
        SELECT
            customer_id, round(ventas_total_3m, 2) AS sales, CAST(sales AS DECIMAL(28, 2)) AS money
        FROM dim_features
        WHERE customer_id IS NOT NULL AND sales > 0
    )
    WINDOW best_first AS (ORDER BY sales DESC, customer_id)
)
SELECT
    customer_id,
    sales,
    sales_rank,
    CAST(through AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
    CASE WHEN (through - money) * 100 < whole * 80 THEN 'A'
         WHEN (through - money) * 100 < whole * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
