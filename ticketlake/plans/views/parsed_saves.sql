-- Each audit save with the fields of its body, null where absent or of another kind.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM audit_saves
)
SELECT save_id, feed_id, saved_at,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(document, '$.last_update') = 'VARCHAR'
            THEN document ->> '$.last_update' END AS last_update,
       CASE WHEN json_type(document, '$.metrics.sent_attempts') LIKE '%BIGINT'
            THEN try_cast(document ->> '$.metrics.sent_attempts' AS BIGINT) END AS sent_attempts,
       CASE WHEN json_type(document, '$.metrics.confirmed') LIKE '%BIGINT'
            THEN try_cast(document ->> '$.metrics.confirmed' AS BIGINT) END AS confirmed,
       CASE WHEN json_type(document, '$.metrics.errors') LIKE '%BIGINT'
            THEN try_cast(document ->> '$.metrics.errors' AS BIGINT) END AS errors,
       CASE WHEN json_type(document, '$.metrics.start_time') = 'VARCHAR'
            THEN document ->> '$.metrics.start_time' END AS start_time,
       last_update IS NOT NULL AND confirmed IS NOT NULL AS readable,
       CASE WHEN NOT readable THEN NULL
            WHEN contains(last_update, 'T') THEN split_part(split_part(last_update, 'T', 2), '.', 1)
            ELSE last_update END AS audit_time,
       row_number() OVER (PARTITION BY feed_id ORDER BY saved_at DESC, save_id DESC) = 1 AS is_latest
FROM documents
