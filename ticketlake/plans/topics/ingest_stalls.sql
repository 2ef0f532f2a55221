WITH served AS (
    SELECT m.feed_id, appended_at, written_at AS resumed_at
    FROM (SELECT DISTINCT * FROM topic_appends) m
    ASOF LEFT JOIN (SELECT * FROM lake_files WHERE is_committed) f
        ON m.feed_id = f.feed_id AND date_trunc('minute', appended_at) <= written_at
)
SELECT feed_id, min(appended_at) AS waiting_since, resumed_at,
       epoch_us(coalesce(resumed_at, (SELECT max(appended_at) FROM topic_appends)))
           - epoch_us(min(appended_at)) AS stalled_us,
       count(*) AS messages
FROM served
JOIN feeds USING (feed_id)
WHERE date_trunc('minute', resumed_at) IS DISTINCT FROM date_trunc('minute', appended_at)
GROUP BY feed_id, trigger_seconds, resumed_at
HAVING messages >= 3 AND stalled_us > (2 * coalesce(trigger_seconds, 0)::BIGINT + 1_800) * 1_000_000
