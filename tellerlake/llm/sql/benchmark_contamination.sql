WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), onward AS (
    SELECT place, id, is_item, size, start,
           list(word) OVER (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT place, id, is_item, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
), stretches AS (
    SELECT place, id, is_item, width, start, array_to_string(words[:width], ' ') AS wording
    FROM onward JOIN widths ON width <= len(words) AND (NOT is_item OR width = least(size, 13))
), hit_words AS (
    SELECT d.place, i.id AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM stretches d JOIN stretches i USING (wording)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
