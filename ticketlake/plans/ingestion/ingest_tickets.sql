SELECT feed_id, ticket_id, client_id, creation_date, request, type, priority, support_team
FROM decoded_messages
