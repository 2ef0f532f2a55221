SELECT feed_id, partition_no, msg_offset,
       ticket_id, client_id, creation_date, request, type, priority, support_team
FROM decoded_messages m
WHERE ticket_id IS NOT NULL
  AND NOT EXISTS (FROM lake_rows l WHERE l.feed_id = m.feed_id AND l.ticket_id = m.ticket_id)
QUALIFY row_number()
    OVER (PARTITION BY feed_id, ticket_id ORDER BY msg_time, partition_no, msg_offset) = 1
