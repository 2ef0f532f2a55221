WITH hours AS (
    SELECT support_team, created_at::DATE AS day, isodow(created_at) AS weekday,
           hour(created_at) AS hour_of_day, count(*) AS n
    FROM first_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT support_team, total, weekday, hour_of_day
    FROM (SELECT support_team, sum(n) AS total FROM hours GROUP BY support_team),
         range(1, 8) AS days(weekday), range(24) AS clock(hour_of_day)
)
SELECT support_team, weekday::INT AS weekday, hour_of_day::INT AS hour_of_day,
       coalesce(sum(n), 0)::BIGINT AS tickets, coalesce(max(n), 0) AS peak, tickets / total AS share
FROM slots
LEFT JOIN hours USING (support_team, weekday, hour_of_day)
GROUP BY support_team, weekday, hour_of_day, total
