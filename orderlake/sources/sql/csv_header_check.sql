-- needs: entity_columns, landed_lines
WITH files AS (
    SELECT
        f.file_name,
        string_split(translate(replace(any_value(l.header), '"', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',') AS names,
        count(*) FILTER (NOT l.is_header) AS record_count
    FROM (SELECT DISTINCT file_name FROM landing_lines) AS f
    LEFT JOIN landed_lines AS l USING (file_name)
    GROUP BY f.file_name
)
SELECT
    file_name,
    entity,
    CASE WHEN entity IS NULL THEN 'ignored'
         WHEN names = expected THEN 'ok'
         WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
         ELSE 'different' END AS status,
    nullif(array_to_string(
        [name FOR name IN expected IF NOT coalesce(list_contains(names, name), false)], ','
    ), '') AS missing_columns,
    record_count
FROM files
LEFT JOIN entity_columns ON starts_with(file_name, entity) AND ends_with(file_name, '.csv')
