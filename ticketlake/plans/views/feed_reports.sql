-- The counts, verdict and states of each expected feed.
WITH sides AS (
    SELECT feed_id, audit_time, if(readable, confirmed, 0) AS confirmed,
           CASE WHEN readable THEN 'AVAILABLE' WHEN NOT readable THEN 'UNREADABLE'
                ELSE 'MISSING' END AS audit_state,
           CASE WHEN feed_id NOT IN (SELECT feed_id FROM lake_files) THEN 'MISSING'
                WHEN feed_id IN (SELECT feed_id FROM lake_files
                                 WHERE is_committed AND NOT is_readable) THEN 'UNREADABLE'
                ELSE 'AVAILABLE' END AS lake_state,
           (SELECT count(*) FROM lake_rows l WHERE l.feed_id = f.feed_id) AS row_count
    FROM feeds f
    LEFT JOIN (SELECT * FROM parsed_saves WHERE is_latest) USING (feed_id)
)
SELECT feed_id, confirmed, if(lake_state = 'AVAILABLE', row_count, 0) AS stored,
       confirmed - stored AS lag,
       CASE WHEN lag > 0 THEN 'LAGGING' WHEN lag < -20 THEN 'GHOST_DATA'
            WHEN lag < 0 THEN 'LAKE_AHEAD' WHEN confirmed > 0 THEN 'SYNCED'
            ELSE 'WAITING' END AS status,
       audit_state, audit_time, lake_state
FROM sides
