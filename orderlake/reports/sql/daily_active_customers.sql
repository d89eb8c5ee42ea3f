-- needs: known_history, dim_date
SELECT
    date AS calendar_date,
    count(DISTINCT customer_id) AS active_count,
    count(DISTINCT customer_id) FILTER (order_date = date) AS buyer_count
FROM dim_date
LEFT JOIN (FROM known_history WHERE order_id IS NOT NULL)
    ON order_date <= date AND order_date > date - INTERVAL 3 MONTH
GROUP BY date
