WITH leftovers AS (
    SELECT feed_id, count(*) AS found
    FROM lake_rows ANTI JOIN deliveries USING (feed_id, ticket_id)
    WHERE file_id IN (SELECT file_id FROM lake_files WHERE batch_no IS NULL)
    GROUP BY feed_id
)
SELECT feed_id, confirmed, stored AS stored_before, status AS status_before,
       if((status, audit_state, lake_state) = ('GHOST_DATA', 'AVAILABLE', 'AVAILABLE'),
          coalesce(found, 0), 0) AS moved,
       stored - moved AS stored_after,
       CASE WHEN confirmed > stored_after THEN 'LAGGING'
            WHEN confirmed + 20 < stored_after THEN 'GHOST_DATA'
            WHEN confirmed < stored_after THEN 'LAKE_AHEAD' WHEN confirmed > 0 THEN 'SYNCED'
            ELSE 'WAITING' END AS status_after
FROM feed_reports
LEFT JOIN leftovers USING (feed_id)
