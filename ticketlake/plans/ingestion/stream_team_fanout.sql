SELECT unnest(if(priority = 'CRITIQUE', [support_team, 'urgent'], [support_team])) AS queue,
       feed_id, partition_no, msg_offset, ticket_id, priority
FROM decoded_messages
