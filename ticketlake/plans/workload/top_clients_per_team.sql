SELECT support_team,
       (row_number() OVER (PARTITION BY support_team ORDER BY count(*) DESC, client_id))::INT AS place,
       client_id, count(*) AS tickets, count(*) FILTER (priority = 'CRITIQUE') AS critical,
       count(*) / sum(count(*)) OVER (PARTITION BY support_team) AS share
FROM first_tickets
WHERE client_id IS NOT NULL
GROUP BY support_team, client_id
QUALIFY place <= 10
