SELECT delivery_id, d.feed_id, d.ticket_id, sent_at,
       min(last_processed_at) AS stored_at, stored_at IS NULL AS overdue
FROM sends d
LEFT JOIN lake_rows l
    ON l.feed_id = d.feed_id AND l.ticket_id = d.ticket_id
   AND last_processed_at BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR
WHERE outcome = 'confirmed' AND d.ticket_id IS NOT NULL
GROUP BY delivery_id, d.feed_id, d.ticket_id, sent_at
