SELECT feed_id, ticket_id, coalesce(d.copies, 0) AS attempts, coalesce(m.copies, 0) AS topic_copies,
       coalesce(l.copies, 0) AS lake_copies, first_sent_at, confirmed_at, first_stored_at,
       CASE WHEN l.copies > 0 THEN 'lake' WHEN m.copies > 0 THEN 'topic' ELSE 'publisher' END AS stage
FROM (SELECT feed_id, ticket_id, count(*) AS copies, min(sent_at) AS first_sent_at,
             min(answered_at) FILTER (outcome = 'confirmed') AS confirmed_at
      FROM sends GROUP BY ALL) d
FULL JOIN (SELECT feed_id, ticket_id, count(*) AS copies FROM decoded_messages GROUP BY ALL) m
    USING (feed_id, ticket_id)
FULL JOIN (SELECT feed_id, ticket_id, count(*) AS copies, min(last_processed_at) AS first_stored_at
           FROM lake_rows GROUP BY ALL) l USING (feed_id, ticket_id)
WHERE ticket_id IS NOT NULL
