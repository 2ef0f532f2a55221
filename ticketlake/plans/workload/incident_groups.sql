WITH RECURSIVE tickets AS (
    SELECT * FROM first_tickets WHERE created_at IS NOT NULL
), links AS (
    SELECT a.ticket_id AS here, b.ticket_id AS there
    FROM tickets a JOIN tickets b USING (feed_id, client_id)
    WHERE abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 86_400_000_000
    UNION
    SELECT a.ticket_id, b.ticket_id
    FROM tickets a JOIN tickets b USING (feed_id, type, priority)
    WHERE priority = 'CRITIQUE'
      AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 1_800_000_000
), reached(ticket_id, incident_id) AS (
    SELECT ticket_id, ticket_id FROM tickets
    WHERE ticket_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, incident_id FROM reached JOIN links ON here = ticket_id WHERE incident_id < there
)
SELECT ticket_id, feed_id, incident_id, count(*) OVER incident AS incident_size,
       min(created_at) OVER incident AS opened_at
FROM tickets
JOIN (SELECT ticket_id, min(incident_id) AS incident_id FROM reached GROUP BY ticket_id)
    USING (ticket_id)
WINDOW incident AS (PARTITION BY incident_id)
