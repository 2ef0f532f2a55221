WITH versions AS (
    SELECT feed_id, ticket_id, client_id, creation_date, request, type, priority,
           last_processed_at AS version_at, true AS is_stored, row_id AS id
    FROM lake_rows
    UNION ALL
    SELECT feed_id, ticket_id, client_id, creation_date, request, type, priority,
           queued_at, false, entry_id
    FROM outbox_entries
)
SELECT * EXCLUDE (is_stored, id),
       CASE WHEN bool_and(is_stored) OVER ticket THEN 'kept'
            WHEN NOT bool_or(is_stored) OVER ticket THEN 'inserted'
            WHEN is_stored THEN 'stale' ELSE 'updated' END AS action
FROM versions
WHERE ticket_id IS NOT NULL
WINDOW ticket AS (PARTITION BY feed_id, ticket_id)
QUALIFY row_number() OVER (ticket ORDER BY version_at DESC, is_stored DESC, id DESC) = 1
