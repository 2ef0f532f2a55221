WITH inactive AS (
    SELECT client_id
    FROM lake_rows ANTI JOIN outbox_tickets USING (client_id)
    WHERE client_id IS NOT NULL
    GROUP BY client_id
    HAVING max(last_processed_at) < (SELECT max(last_processed_at) FROM lake_rows) - INTERVAL 21 DAY
), marked AS (
    SELECT *, coalesce(if(client_id IS NULL,
                          ticket_id IN (SELECT ticket_id FROM lake_rows JOIN inactive USING (client_id)
                                        WHERE ticket_id <> ''),
                          client_id IN (FROM inactive)), false) AS anonymised
    FROM lake_rows
)
SELECT row_id, feed_id, ticket_id, if(anonymised, NULL, client_id) AS client_id, creation_date,
       if(anonymised, NULL, request) AS request, type, priority, last_processed_at, anonymised
FROM marked
