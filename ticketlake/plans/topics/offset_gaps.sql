SELECT feed_id, partition_no, msg_offset + 1 AS from_offset,
       lead(msg_offset) OVER in_partition AS until_offset, until_offset - from_offset AS absent,
       msg_time AS time_before, lead(msg_time) OVER in_partition AS time_after
FROM topic_messages
WINDOW in_partition AS (PARTITION BY feed_id, partition_no ORDER BY msg_offset)
QUALIFY absent > 0
