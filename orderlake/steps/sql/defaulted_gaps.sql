-- needs: averaged_gaps
SELECT customer_id, coalesce(g.mean_gap, 0) AS mean_gap, g.mean_gap IS NULL AS filled
FROM averaged_gaps AS g
