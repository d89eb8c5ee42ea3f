-- The lines that are not blank, split into fields, each with its file's header.
WITH filled AS (
    SELECT
        *,
        nullif(regexp_extract(
            file_name, '(?s)^(orders_header|orders_detail|customers|products).*\.csv$', 1), ''
        ) AS entity,
        row_number() OVER file = 1 AS is_header,
        regexp_replace(first_value(line_text) OVER file, '^\x{FEFF}', '') AS header
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
),
texts AS (SELECT *, CASE WHEN is_header THEN header ELSE line_text END AS text FROM filled)
SELECT
    * EXCLUDE (text),
    regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM texts
