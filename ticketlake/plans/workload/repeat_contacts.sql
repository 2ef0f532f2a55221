SELECT ticket_id, feed_id, client_id, lag(ticket_id) OVER subject AS previous_ticket_id,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER subject) AS gap_us,
       level > lag(level) OVER subject AS escalated
FROM (SELECT *, list_position(['BASSE', 'MOYENNE', 'HAUTE', 'CRITIQUE'], priority) AS level
      FROM first_tickets)
WHERE created_at IS NOT NULL AND client_id IS NOT NULL AND type IS NOT NULL
WINDOW subject AS (PARTITION BY feed_id, client_id, type ORDER BY created_at, ticket_id)
QUALIFY gap_us <= 86_400_000_000
