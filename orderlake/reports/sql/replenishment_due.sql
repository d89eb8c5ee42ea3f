-- needs: fact_order_line, anchor_date
WITH days AS (
    SELECT
        customer_id,
        product_id,
        order_date,
        sum(qty_units) AS units,
        order_date - lag(order_date) OVER (PARTITION BY customer_id, product_id ORDER BY order_date)
            AS gap
    FROM fact_order_line
    WHERE canal = 'tradicional'
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, product_id, order_date
)
SELECT
    customer_id,
    product_id,
    max(order_date) AS last_bought,
    last_bought + CAST(ceil(avg(gap)) AS INTEGER) AS due_date,
    avg(units) AS usual_units
FROM days
GROUP BY customer_id, product_id
HAVING count(*) >= 3
   AND last_bought > (FROM anchor_date) - INTERVAL 3 MONTH
   AND due_date <= (FROM anchor_date) + 7
