WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM phrases d JOIN phrases i USING (phrase) WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
