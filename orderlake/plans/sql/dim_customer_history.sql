-- needs: ranked_customers
WITH daily AS (
    SELECT customer_id, CAST(delivered_at AS DATE) AS valid_from, canal, sales_zone
    FROM ranked_customers
    WHERE customer_id IS NOT NULL
    QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY customer_id, CAST(delivered_at AS DATE))
),
versions AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER by_day = 1
         OR canal IS DISTINCT FROM lag(canal) OVER by_day
         OR sales_zone IS DISTINCT FROM lag(sales_zone) OVER by_day
)
SELECT
    customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    canal,
    sales_zone,
    valid_to IS NULL AS is_current
FROM versions
