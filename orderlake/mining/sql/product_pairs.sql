-- needs: fact_order_line
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT order_id, product_id FROM fact_order_line
        WHERE canal = 'tradicional' AND product_id IS NOT NULL
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_count,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
