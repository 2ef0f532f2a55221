SELECT feed_id, partition_no, msg_offset, ticket_id, client_id, support_team
FROM decoded_messages
