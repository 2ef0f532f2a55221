WITH committed AS (
    SELECT feed_id, partition_no, max(until_offset) AS committed_offset
    FROM lake_files WHERE is_committed GROUP BY ALL
), retained AS (
    SELECT feed_id, partition_no, min(msg_offset) AS lowest_offset FROM topic_messages GROUP BY ALL
), unread AS (
    SELECT DISTINCT *, coalesce(msg_offset >= lowest_offset, false) AS is_held,
           appended_at + to_days(retention_days)
               <= (SELECT max(appended_at) FROM topic_appends) + INTERVAL 7 DAY AS expires_soon
    FROM topic_appends
    JOIN feeds USING (feed_id)
    LEFT JOIN committed USING (feed_id, partition_no)
    LEFT JOIN retained USING (feed_id, partition_no)
    WHERE retention_days IS NOT NULL AND coalesce(msg_offset >= committed_offset, true)
)
SELECT feed_id, partition_no, retention_days,
       count(*) FILTER (NOT is_held) AS expired_unread,
       count(*) FILTER (is_held) AS waiting,
       count(*) FILTER (is_held AND expires_soon) AS expiring,
       min(appended_at) FILTER (is_held) AS oldest_waiting
FROM unread
GROUP BY feed_id, partition_no, retention_days
HAVING expired_unread > 0 OR expiring > 0
