SELECT feed_id, client_id, ticket_id, type, priority, msg_time, count(*) OVER client AS messages
FROM decoded_messages
WHERE client_id IS NOT NULL AND ticket_id IS NOT NULL
WINDOW client AS (PARTITION BY feed_id, client_id)
QUALIFY row_number() OVER (client ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) = 1
