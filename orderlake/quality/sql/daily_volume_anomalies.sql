-- needs: clean_orders, dim_date
WITH days AS (
    SELECT date, count(order_date) AS order_count
    FROM dim_date LEFT JOIN clean_orders ON order_date = date
    GROUP BY date
)
SELECT
    d.date AS calendar_date,
    d.order_count,
    CAST(median(p.order_count) AS DOUBLE) AS baseline,
    CASE WHEN d.order_count < baseline / 2 THEN 'low'
         WHEN d.order_count > baseline * 2 THEN 'high'
         ELSE 'normal' END AS status
FROM (SELECT *, date - 7 * CAST(unnest(range(1, 9)) AS INTEGER) AS earlier FROM days) AS d
JOIN days AS p ON p.date = d.earlier
GROUP BY d.date, d.order_count
HAVING count(*) = 8
