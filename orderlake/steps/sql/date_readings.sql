-- needs: typed_cells
SELECT *, CASE WHEN regexp_full_match(raw_value, '(?s) *\d{4}-\d\d-\d\d([T ].*)?')
                AND ltrim(raw_value, ' ') NOT LIKE '0000%'
               THEN try_cast(left(ltrim(raw_value, ' '), 10) AS DATE) END AS reading
FROM typed_cells
WHERE column_name = 'order_date'
