WITH spaced AS (
    SELECT *, epoch_us(created_at)
              - epoch_us(lag(created_at) OVER (PARTITION BY client_id ORDER BY created_at)) AS gap_us
    FROM first_tickets
    WHERE created_at IS NOT NULL AND client_id IS NOT NULL
), subjects AS (
    SELECT client_id, type AS top_type
    FROM spaced
    WHERE type IS NOT NULL
    GROUP BY client_id, type
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, type) = 1
)
SELECT client_id, count(*) AS tickets, count(DISTINCT feed_id) AS feed_count,
       count(*) FILTER (priority = 'CRITIQUE') AS critical,
       min(created_at) AS first_at, max(created_at) AS last_at, top_type,
       list(gap_us ORDER BY gap_us NULLS LAST)[count(*) // 2] AS median_gap_us
FROM spaced
LEFT JOIN subjects USING (client_id)
GROUP BY client_id, top_type
