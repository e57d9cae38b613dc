WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_starts AS (
    SELECT id, words, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id AS item_id, words[place:place + 12] AS phrase FROM item_starts
), document_words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
), ahead AS (
    SELECT id, place,
           list(word) OVER (PARTITION BY id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM document_words
), phrases AS (
    SELECT id, place,
           unnest(list_transform(lengths, lambda n: words[1:n])) AS phrase
    FROM ahead, (SELECT list(DISTINCT len(phrase)) AS lengths FROM windows)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS place
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
