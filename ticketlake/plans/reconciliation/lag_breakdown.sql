WITH balances AS (
    SELECT feed_id, ticket_id, coalesce(c, 0) AS c, coalesce(s, 0) AS s
    FROM (SELECT feed_id, ticket_id, count(*) AS c FROM sends WHERE outcome = 'confirmed' GROUP BY ALL)
    FULL JOIN (SELECT feed_id, ticket_id, count(*) AS s FROM lake_rows GROUP BY ALL)
        USING (feed_id, ticket_id)
)
SELECT feed_id, coalesce(sum(c), 0)::BIGINT AS confirmed, coalesce(sum(s), 0)::BIGINT AS stored,
       confirmed - stored AS lag,
       sum(if(ticket_id IS NOT NULL AND c > s, c - s, 0))::BIGINT AS missing,
       sum(if(ticket_id IS NOT NULL AND s > c AND c > 0, s - c, 0))::BIGINT AS repeated,
       sum(if(ticket_id IS NOT NULL AND c = 0, s, 0))::BIGINT AS unexplained,
       coalesce(sum(if(ticket_id IS NULL, s - c, 0)), 0)::BIGINT AS unidentified,
       missing > 0 AND lag <= 0 AS hidden_loss
FROM feeds
LEFT JOIN balances USING (feed_id)
GROUP BY feed_id
