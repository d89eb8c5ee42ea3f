-- needs: dim_date
SELECT
    date,
    CAST(date - INTERVAL 3 MONTH AS DATE) AS starts_after,
    min(later) FILTER (later - INTERVAL 3 MONTH >= date) AS leaves_on
FROM (SELECT date, date + CAST(unnest(range(85, 96)) AS INTEGER) AS later FROM dim_date)
GROUP BY date
