-- The top-level fields of each message that reads as a JSON object; the last of a repeated name.
-- DuckDB's parser is strict, so invalid bytes, single quotes and trailing text are dealt with first.
WITH patterns AS (
    SELECT '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''' AS quoted,
           '(?:' || quoted || '|[^{}"'']' AS part,
           '[0-7].|(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}' AS utf8_hex
), texts AS (
    SELECT feed_id, partition_no, msg_offset, msg_time,
           coalesce(try(decode(msg_value)), decode(unhex(array_to_string(list_transform(
               regexp_extract_all(hex(msg_value), (SELECT utf8_hex FROM patterns) || '|..'),
               lambda unit: if(length(unit) = 2 AND unit >= '80', 'EFBFBD', unit)), '')))) AS text
    FROM topic_messages
), objects AS (
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) THEN text ELSE array_to_string(list_transform(
               regexp_extract_all(
                   regexp_extract(text, (
                       SELECT '^\s*\{' || part || '|\{' || part || '|\{' || part || ')*\})*\})*\}'
                       FROM patterns)),
                   (SELECT quoted || '|[^"'']+' FROM patterns)),
               lambda token: if(token[1] = '''',
                   '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"', token)), '')
           END AS object
    FROM texts
)
SELECT feed_id, partition_no, msg_offset, msg_time, field.key AS name,
       if(field.type = 'NULL', NULL, field.value ->> '$') AS text,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN regexp_full_match(field.value, '-?\d+') THEN 'integer'
            ELSE 'decimal' END AS kind
FROM objects,
     json_each(CASE WHEN NOT json_valid(object) THEN '{}'
                    WHEN json_type(object) = 'OBJECT' THEN object ELSE '{}' END) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY feed_id, partition_no, msg_offset, field.key)
