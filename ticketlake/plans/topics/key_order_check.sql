SELECT feed_id, hex(msg_key) AS key_hex, count(*) AS messages,
       count(DISTINCT partition_no) AS partition_count,
       count(*) FILTER (msg_time < earlier) AS inversions
FROM (SELECT *, lag(msg_time)
                    OVER (PARTITION BY feed_id, msg_key, partition_no ORDER BY msg_offset) AS earlier
      FROM topic_messages
      WHERE octet_length(msg_key) > 0)
GROUP BY feed_id, msg_key
HAVING partition_count > 1 OR inversions > 0
