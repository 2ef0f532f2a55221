WITH judged AS (
    SELECT *,
           CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
                WHEN client_id IS NULL
                     AND coalesce(ticket_id, creation_date, request, type, priority) IS NULL
                    THEN 'undecodable'
                WHEN ticket_id IS NULL OR ticket_id = '' THEN 'no_ticket_id'
                WHEN client_id IS NULL THEN 'no_client_id'
                WHEN created_at IS NULL THEN 'bad_creation_date' END AS reason
    FROM decoded_messages
)
SELECT feed_id, partition_no, msg_offset, if(reason IS NULL, 'lake', 'quarantine') AS destination,
       reason, ticket_id, if(reason IS NULL, NULL, octet_length(msg_value))::INT AS raw_bytes
FROM judged
