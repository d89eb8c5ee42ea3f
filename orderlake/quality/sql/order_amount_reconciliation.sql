-- needs: fact_order_line
SELECT
    order_id,
    order_net_amount AS header_amount,
    min(order_net_amount_replicated) AS replicated_min,
    max(order_net_amount_replicated) AS replicated_max,
    sum(line_net_amount) AS lines_amount,
    CASE WHEN replicated_max IS NULL THEN 'no_replicated'
         WHEN replicated_max - replicated_min > 0.005 THEN 'replicated_varies'
         WHEN abs(order_net_amount - replicated_max) > 0.005 THEN 'header_differs'
         WHEN lines_amount IS NULL OR abs(lines_amount - order_net_amount) > 0.005
             THEN 'lines_differ' END AS reason
FROM fact_order_line
WHERE qty_units IS NOT NULL
GROUP BY order_id, order_net_amount
HAVING reason IS NOT NULL
