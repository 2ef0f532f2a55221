SELECT feed_id, client_id::VARCHAR AS msg_key,
       ticket_id, client_id, creation_date, request, type, priority
FROM outbox_entries
