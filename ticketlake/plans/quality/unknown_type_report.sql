-- DuckDB counts edits in bytes, so each code point is first turned into one byte.
WITH unknown AS (
    SELECT type, count(*) AS row_count, count(DISTINCT feed_id) AS feed_count
    FROM lake_rows
    WHERE type NOT IN (SELECT type FROM known_types)
    GROUP BY type
), distances AS (
    SELECT u.type, k.type AS suggested_type, place,
           levenshtein(
               regexp_replace(translate(lower(trim(u.type, ' ')), 'èé', 'AB'), '[^\x00-\x7f]', 'C', 'g'),
               translate(lower(k.type), 'èé', 'AB'))::INT AS distance
    FROM unknown u, known_types k
), nearest AS (
    SELECT * FROM distances WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY distance, place) = 1
)
SELECT type, row_count, feed_count, suggested_type, distance,
       coalesce(suggested_type <> 'Demande Info', false) AS misrouted
FROM unknown
LEFT JOIN nearest USING (type)
