SELECT feed_id, partition_no, msg_offset, ticket_id, client_id, support_team
FROM decoded_messages m
WHERE NOT EXISTS (
    FROM lake_files f
    WHERE f.feed_id = m.feed_id AND f.partition_no = m.partition_no
      AND is_committed AND until_offset > msg_offset
)
