-- needs: known_history, anchor_date
WITH dated AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
        AS cohort_month
    FROM known_history
),
grid AS (
    SELECT
        cohort_month,
        unnest(range(date_diff('month', cohort_month, (FROM anchor_date)) + 1)) AS months_since,
        cohort_size
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
)
SELECT
    grid.cohort_month,
    CAST(months_since AS INTEGER) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyer_count,
    buyer_count / cohort_size AS retention,
    coalesce(sum(order_net_amount), 0) AS net_sales
FROM grid
LEFT JOIN dated ON dated.cohort_month = grid.cohort_month
               AND date_diff('month', dated.cohort_month, order_date) = months_since
GROUP BY grid.cohort_month, months_since, cohort_size
