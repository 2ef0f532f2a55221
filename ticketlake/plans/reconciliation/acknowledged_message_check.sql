SELECT delivery_id, d.feed_id, d.ticket_id,
       CASE WHEN d.partition_no IS NULL OR d.msg_offset IS NULL THEN 'no_position'
            WHEN m.msg_time IS NOT NULL THEN 'different'
            WHEN NOT EXISTS (FROM topic_messages o
                             WHERE o.feed_id = d.feed_id AND o.partition_no = d.partition_no
                               AND o.msg_offset < d.msg_offset) THEN 'expired'
            ELSE 'lost' END AS finding
FROM sends d
LEFT JOIN decoded_messages m USING (feed_id, partition_no, msg_offset)
WHERE outcome = 'confirmed' AND (m.msg_time IS NULL OR m.ticket_id IS DISTINCT FROM d.ticket_id)
