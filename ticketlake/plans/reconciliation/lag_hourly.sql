WITH hours AS (
    SELECT feed_id, hour_start, coalesce(confirmed, 0) AS confirmed, coalesce(stored, 0) AS stored
    FROM (SELECT feed_id, date_trunc('hour', answered_at) AS hour_start, count(*) AS confirmed
          FROM sends WHERE outcome = 'confirmed' AND answered_at IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT feed_id, date_trunc('hour', last_processed_at) AS hour_start, count(*) AS stored
               FROM lake_rows GROUP BY ALL) USING (feed_id, hour_start)
)
SELECT *, (sum(confirmed - stored) OVER (PARTITION BY feed_id ORDER BY hour_start))::BIGINT AS lag
FROM hours
