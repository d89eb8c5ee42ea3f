-- needs: dim_date
SELECT CAST(date_trunc('month', date) AS DATE) AS order_month, list(date ORDER BY date) AS days
FROM dim_date
GROUP BY ALL
