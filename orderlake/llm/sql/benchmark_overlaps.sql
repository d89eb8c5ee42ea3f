-- Each document's words inside ten-word passages of the benchmark, and inside near matches, which
-- have up to two other words between. Ids must be unique.
WITH RECURSIVE worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded WHERE NOT is_item
), windows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, len(terms) AS width
    FROM (
        SELECT id::VARCHAR AS item, unnest([
            words[start:start + 9] FOR start IN range(1, greatest(len(words) - 8, 2))
        ]) AS terms
        FROM worded WHERE is_item AND len(words) > 0
    )
), terms AS (
    SELECT number, unnest(terms) AS word, generate_subscripts(terms, 1) AS nth FROM windows
), begun AS (
    SELECT id, number, nth, place AS first, place AS last FROM placed JOIN terms USING (word)
    WHERE nth = 1
    UNION ALL
    SELECT id, number, nth, first, min(place)
    FROM (
        SELECT id, t.*, first, unnest(range(last + 1, first + t.nth + 2)) AS place
        FROM begun JOIN terms AS t ON t.number = begun.number AND t.nth = begun.nth + 1
    ) SEMI JOIN placed USING (id, place, word)
    GROUP BY id, number, nth, first
), hits AS (
    SELECT id, item, last - max(first) < width AS exact, unnest(range(max(first), last + 1)) AS word
    FROM begun JOIN windows USING (number)
    WHERE nth = width
    GROUP BY id, number, item, width, last
), found AS (
    SELECT
        id,
        count(DISTINCT word) FILTER (exact) AS n_hit,
        count(DISTINCT [item]) FILTER (exact) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) FILTER (exact) AS items,
        count(DISTINCT word) - n_hit AS n_near_hit,
        count(DISTINCT [item]) - n_items AS n_near_items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated,
       coalesce(n_near_hit, 0) AS n_near_hit, coalesce(n_near_items, 0) AS n_near_items
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
