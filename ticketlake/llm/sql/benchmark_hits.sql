WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), starts AS (
    SELECT doc_id, item_id, length, place,
           list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, item_id, len(words) AS length, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT item_id, ahead AS passage FROM starts WHERE doc_id IS NULL AND len(ahead) = least(length, 13)
), passages AS (
    SELECT doc_id, place, width, ahead[:width] AS passage
    FROM starts
    JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS words, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, coalesce(hits.words, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
