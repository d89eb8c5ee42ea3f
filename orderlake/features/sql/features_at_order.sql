-- needs: collapse_to_orders
WITH history AS (
    SELECT * FROM collapse_to_orders
    WHERE canal = 'tradicional'
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
pairs AS (
    SELECT
        d.customer_id, d.order_date, p.order_date AS earlier_date, p.order_amount,
        p.flag_promo_pedido, p.order_date > d.order_date - INTERVAL 3 MONTH AS recent
    FROM (SELECT DISTINCT customer_id, order_date FROM history) AS d
    LEFT JOIN history AS p ON p.customer_id = d.customer_id AND p.order_date < d.order_date
),
days AS (
    SELECT
        customer_id,
        order_date,
        count(*) FILTER (recent) AS prior_orders,
        coalesce(sum(order_amount) FILTER (recent), 0) AS prior_sales,
        count(*) FILTER (recent AND flag_promo_pedido > 0) AS prior_promo_orders,
        CAST(order_date - max(earlier_date) AS INTEGER) AS days_since_previous
    FROM pairs
    GROUP BY customer_id, order_date
)
SELECT order_id, days.* FROM history JOIN days USING (customer_id, order_date)
