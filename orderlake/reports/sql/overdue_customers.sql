-- needs: known_history, anchor_date
SELECT
    customer_id,
    max(order_date) AS last_order_date,
    CAST((FROM anchor_date) - max(order_date) AS INTEGER) AS recencia_dias,
    avg(gap) AS dias_promedio_entre_pedidos,
    max(order_date) + CAST(ceil(avg(gap)) AS INTEGER) AS expected_date
FROM (
    SELECT
        *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM known_history
)
GROUP BY customer_id
HAVING avg(gap) > 0 AND (FROM anchor_date) - max(order_date) > 2 * avg(gap)
