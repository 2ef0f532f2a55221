WITH balances AS (
    SELECT feed_id, ticket_id, coalesce(attempts, 0) AS attempts,
           coalesce(confirmed, 0) AS confirmed, coalesce(stored, 0) AS stored
    FROM (SELECT feed_id, ticket_id, count(*) AS attempts,
                 count(*) FILTER (outcome = 'confirmed') AS confirmed
          FROM sends GROUP BY ALL)
    FULL JOIN (SELECT feed_id, ticket_id, count(*) AS stored FROM lake_rows GROUP BY ALL)
        USING (feed_id, ticket_id)
)
SELECT *,
       CASE WHEN stored = 0 THEN 'missing' WHEN attempts = 0 THEN 'ghost'
            WHEN confirmed = 0 THEN 'unconfirmed' WHEN stored > confirmed THEN 'repeated'
            ELSE 'short' END AS finding
FROM balances
WHERE ticket_id IS NOT NULL AND confirmed <> stored
