WITH saved AS (SELECT * FROM parsed_saves WHERE is_latest AND is_object)
SELECT feed_id, saved_at IS NOT NULL AS restored,
       coalesce(s.sent_attempts, 0)
           + count(delivery_id) FILTER (saved_at IS NULL OR sent_at > saved_at) AS sent_attempts,
       coalesce(s.confirmed, 0) + count(*)
           FILTER (outcome = 'confirmed' AND (saved_at IS NULL OR answered_at > saved_at))
           AS confirmed,
       coalesce(s.errors, 0) + count(*)
           FILTER (outcome = 'error' AND (saved_at IS NULL OR answered_at > saved_at)) AS errors,
       if(saved_at IS NULL, '2025-04-14T00:00:00', s.start_time) AS start_time
FROM (SELECT feed_id FROM audit_saves UNION SELECT feed_id FROM deliveries)
LEFT JOIN saved s USING (feed_id)
LEFT JOIN sends USING (feed_id)
GROUP BY feed_id, saved_at, s.sent_attempts, s.confirmed, s.errors, s.start_time
