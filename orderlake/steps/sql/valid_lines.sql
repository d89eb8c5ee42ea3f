-- needs: typed_lines
SELECT * EXCLUDE (delivered_at) FROM typed_lines WHERE qty_units > 0
