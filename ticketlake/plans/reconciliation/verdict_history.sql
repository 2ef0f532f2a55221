WITH sides AS (
    SELECT save_id, feed_id, saved_at, if(readable, confirmed, 0) AS confirmed,
           (SELECT count(*) FROM lake_rows l
            WHERE l.feed_id = s.feed_id AND last_processed_at <= saved_at) AS stored
    FROM parsed_saves s
)
SELECT *, confirmed - stored AS lag,
       CASE WHEN lag > 0 THEN 'LAGGING' WHEN lag < -20 THEN 'GHOST_DATA'
            WHEN lag < 0 THEN 'LAKE_AHEAD' WHEN confirmed > 0 THEN 'SYNCED'
            ELSE 'WAITING' END AS status,
       status IS DISTINCT FROM lag(status) OVER (PARTITION BY feed_id ORDER BY saved_at, save_id)
           AS changed
FROM sides
