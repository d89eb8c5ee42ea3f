-- needs: fact_order_line
SELECT
    product_id,
    count(*) AS line_count,
    covar_pop(x, y) / var_pop(x) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM (
    SELECT product_id, ln(line_net_amount / qty_units) AS x, ln(qty_units) AS y
    FROM fact_order_line
    WHERE product_id IS NOT NULL AND line_net_amount > 0
)
GROUP BY product_id
HAVING count(*) >= 30 AND stddev_pop(x) > 0.01
