WITH measured AS (
    SELECT feed_id,
           greatest(0, epoch_us(max(msg_time) OVER earlier) - epoch_us(msg_time)) AS late_us
    FROM topic_messages
    WINDOW earlier AS (PARTITION BY feed_id, partition_no ORDER BY msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed_id, count(*) AS messages, count(*) FILTER (late_us > 0) AS late,
       count(*) FILTER (late_us > 60_000_000) AS over_minute,
       count(*) FILTER (late_us > 3_600_000_000) AS over_hour,
       count(*) FILTER (late_us > 86_400_000_000) AS over_day, max(late_us) AS max_lateness_us
FROM measured
GROUP BY feed_id
