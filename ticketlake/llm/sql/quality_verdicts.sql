WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_no
          FROM (FROM windows QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE line_words > 0
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders,
           normal <> '' AND (holders > 10 OR holders >= 3
                             AND 2 * holders > count(DISTINCT doc_id) OVER (PARTITION BY source)) AS goes
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (goes) AS gone,
           sum(line_words) FILTER (goes)::BIGINT AS lost
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost >= greatest(20, n_words / 4), true) AS kept,
       coalesce(gone, 0) AS n_lines_removed, coalesce(lost, 0) AS n_words_removed
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN line_counts USING (doc_id)
