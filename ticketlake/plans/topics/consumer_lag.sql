WITH flagged AS (
    SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS waits
    FROM topic_messages
    LEFT JOIN (SELECT feed_id, partition_no, max(until_offset) AS committed_offset
               FROM lake_files WHERE is_committed GROUP BY ALL) USING (feed_id, partition_no)
)
SELECT feed_id, partition_no, max(msg_offset) + 1 AS end_offset, committed_offset,
       count(*) FILTER (waits) AS waiting,
       coalesce(sum(octet_length(msg_value)) FILTER (waits), 0)::BIGINT AS waiting_bytes,
       min(msg_time) FILTER (waits) AS oldest_waiting
FROM flagged
GROUP BY feed_id, partition_no, committed_offset
