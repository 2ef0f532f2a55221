SELECT feed_id, partition_no, msg_offset,
       ticket_id, client_id, creation_date, request, type, priority
FROM decoded_messages
