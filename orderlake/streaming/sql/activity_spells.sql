-- needs: ranked_orders
WITH days AS (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous
    FROM (
        SELECT DISTINCT customer_id, order_date FROM ranked_orders
        WHERE canal = 'tradicional' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    )
),
starts AS (FROM days WHERE previous IS NULL OR previous <= order_date - INTERVAL 3 MONTH)
SELECT
    customer_id,
    starts.order_date AS spell_start,
    max(days.order_date) AS spell_end,
    count(*) AS buying_days
FROM days
ASOF JOIN starts USING (customer_id, order_date)
GROUP BY customer_id, starts.order_date
