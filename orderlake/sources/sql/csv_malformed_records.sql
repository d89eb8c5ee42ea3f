-- needs: landed_lines
SELECT
    l.file_name,
    l.line_no,
    CASE WHEN l.line_text = l.header THEN 'repeated_header'
         WHEN NOT l.well_quoted THEN 'bad_quotes'
         WHEN h.well_quoted AND len(l.fields) < len(h.fields) THEN 'too_few_fields'
         WHEN h.well_quoted AND len(l.fields) > len(h.fields) THEN 'too_many_fields' END AS reason,
    l.line_text
FROM landed_lines AS l
JOIN landed_lines AS h ON h.file_name = l.file_name AND h.is_header
WHERE l.entity IS NOT NULL AND NOT l.is_header AND reason IS NOT NULL
