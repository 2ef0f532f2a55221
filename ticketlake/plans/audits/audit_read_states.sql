SELECT save_id, feed_id, 'AVAILABLE' AS audit_state,
       confirmed, sent_attempts, errors, start_time, audit_time
FROM parsed_saves
WHERE readable
UNION ALL
SELECT save_id, feed_id, 'UNREADABLE', 0, NULL, NULL, NULL, NULL
FROM parsed_saves
WHERE NOT readable
