WITH tickets AS (
    SELECT feed_id, ticket_id, client_id, creation_date, request, type, priority, support_team
    FROM decoded_messages
)
SELECT DISTINCT * FROM tickets WHERE ticket_id IS NOT NULL
UNION ALL
SELECT * FROM tickets WHERE ticket_id IS NULL
