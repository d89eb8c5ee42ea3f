-- needs: clean_orders, dim_date
WITH days AS (
    SELECT
        date AS calendar_date,
        count(order_date) AS order_count,
        coalesce(sum(order_net_amount), 0) AS net_sales
    FROM dim_date
    LEFT JOIN clean_orders ON order_date = date AND canal = 'tradicional'
    GROUP BY date
)
SELECT
    *,
    avg(net_sales) OVER (ORDER BY calendar_date ROWS 27 PRECEDING) AS avg_28d,
    sum(net_sales) OVER (PARTITION BY last_day(calendar_date) ORDER BY calendar_date)
        AS month_to_date
FROM days
