-- needs: ranked_lines
SELECT
    * EXCLUDE (delivered_at, copy_rank),
    count(*) OVER (PARTITION BY order_id, line_id) AS copy_count
FROM ranked_lines
QUALIFY copy_rank = 1
