-- needs: ranked_orders, ranked_lines
WITH deadlines AS (
    SELECT order_id, min(delivered_at) AS header_at, header_at + INTERVAL 14 DAY AS deadline
    FROM ranked_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, CAST(header_at AS DATE) AS header_day
FROM deadlines AS d
WHERE NOT EXISTS (FROM ranked_lines AS l WHERE l.order_id = d.order_id AND delivered_at <= deadline)
  AND deadline <= greatest(
      (SELECT max(delivered_at) FROM orders_header), (SELECT max(delivered_at) FROM orders_detail))
