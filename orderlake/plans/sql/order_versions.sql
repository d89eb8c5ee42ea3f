-- Each clean order with the version of its customer that it belongs to.
-- needs: clean_orders, dim_customer_history
SELECT
    order_id,
    CASE WHEN valid_from IS NULL THEN 'unknown' WHEN order_date IS NULL THEN 'undated'
         WHEN order_date < valid_from THEN 'earliest' ELSE 'in_force' END AS match_kind,
    valid_from,
    v.canal AS account_canal,
    sales_zone
FROM clean_orders AS o
LEFT JOIN (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first
    FROM dim_customer_history
) AS v ON v.customer_id = o.customer_id AND CASE
    WHEN order_date IS NULL THEN is_current
    ELSE (is_first OR order_date >= valid_from) AND (is_current OR order_date < valid_to) END
