-- needs: ranked_lines
SELECT * EXCLUDE (delivered_at, copy_rank) FROM ranked_lines WHERE copy_rank = 1
