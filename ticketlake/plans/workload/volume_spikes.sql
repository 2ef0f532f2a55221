WITH hours AS (
    SELECT support_team, date_trunc('hour', created_at) AS hour_start, count(*) AS tickets
    FROM first_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT h.support_team, h.hour_start, h.tickets, median(coalesce(e.tickets, 0))::BIGINT AS baseline
FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hours) h
LEFT JOIN hours e
    ON e.support_team = h.support_team AND e.hour_start = h.hour_start - to_days(days_back::INT)
WHERE h.hour_start >= (SELECT min(hour_start) + INTERVAL 7 DAY FROM hours)
GROUP BY h.support_team, h.hour_start, h.tickets
HAVING h.tickets >= 5 AND h.tickets > 3 * baseline
