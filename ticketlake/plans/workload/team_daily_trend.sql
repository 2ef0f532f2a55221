WITH days AS (
    SELECT support_team, created_at::DATE AS created_day, count(*) AS tickets
    FROM first_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.support_team, d.created_day, d.tickets,
       sum(if(d.created_day - e.created_day < 7, e.tickets, 0)) / 7 AS mean_7d,
       (d.tickets - sum(if(d.created_day - e.created_day = 7, e.tickets, 0)))::BIGINT AS week_change,
       sum(e.tickets)::BIGINT AS running_total
FROM days d
JOIN days e ON e.support_team = d.support_team AND e.created_day <= d.created_day
GROUP BY d.support_team, d.created_day, d.tickets
