WITH sides AS (
    SELECT feed_id, readable, if(readable, confirmed, 0) AS confirmed,
           (SELECT count(*) FROM lake_rows l WHERE l.feed_id = f.feed_id) AS stored
    FROM feeds f
    LEFT JOIN (SELECT * FROM parsed_saves WHERE is_latest) USING (feed_id)
)
SELECT feed_id, confirmed, stored, confirmed - stored AS lag,
       CASE WHEN lag > 0 THEN 'LAGGING' WHEN lag < -20 THEN 'GHOST_DATA'
            WHEN lag < 0 THEN 'LAKE_AHEAD' WHEN confirmed > 0 THEN 'SYNCED'
            ELSE 'WAITING' END AS status,
       CASE WHEN readable THEN 'AVAILABLE' WHEN NOT readable THEN 'UNREADABLE'
            ELSE 'MISSING' END AS audit_state
FROM sides
