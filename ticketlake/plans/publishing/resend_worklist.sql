SELECT d.feed_id, d.ticket_id, count(*) AS attempts, max(sent_at) AS last_sent_at,
       last(outcome ORDER BY sent_at, delivery_id) AS last_outcome,
       last(error_kind ORDER BY sent_at, delivery_id) AS last_error_kind
FROM sends d
LEFT JOIN publisher_runs r ON r.run_id = d.run_id AND r.ended_at IS NULL
WHERE d.ticket_id IS NOT NULL
  AND NOT EXISTS (FROM lake_rows l WHERE l.feed_id = d.feed_id AND l.ticket_id = d.ticket_id)
GROUP BY d.feed_id, d.ticket_id
HAVING NOT bool_or(outcome = 'confirmed' OR outcome = 'pending' AND r.run_id IS NOT NULL)
