-- Level by level: a frequent set is extended by each later category of the baskets that hold it.
-- needs: fact_order_line
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_category AS category FROM fact_order_line
    WHERE canal = 'tradicional' AND product_category IS NOT NULL
),
whole AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
sets AS (
    SELECT CAST([] AS VARCHAR[]) AS categories, list(DISTINCT order_id) AS holders FROM items
    UNION ALL
    SELECT list_append(categories, category), list(order_id)
    FROM (SELECT categories, unnest(holders) AS order_id FROM sets)
    JOIN items USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    GROUP BY categories, category
    HAVING count(*) >= 5 AND count(*) * 200 >= (FROM whole)
)
SELECT
    categories,
    CAST(len(categories) AS INTEGER) AS set_size,
    len(holders) AS basket_count,
    len(holders) / (FROM whole) AS support
FROM sets
WHERE len(categories) > 0
