-- needs: known_history, dim_date
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS order_month FROM dim_date
),
states AS (
    SELECT
        order_month,
        bool_or(order_date > last_day(order_month) - INTERVAL 3 MONTH) AS is_active,
        bool_or(order_date < order_month
                AND order_date > (order_month - 1) - INTERVAL 3 MONTH) AS was_active,
        min(order_date) >= order_month AS is_new
    FROM months
    LEFT JOIN (FROM known_history WHERE order_id IS NOT NULL) ON order_date <= last_day(order_month)
    GROUP BY order_month, customer_id
)
SELECT
    order_month,
    count(*) FILTER (is_active) AS active_count,
    count(*) FILTER (is_new) AS new_count,
    count(*) FILTER (is_active AND was_active) AS retained_count,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated_count,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_count
FROM states
GROUP BY order_month
