WITH lags AS (
    SELECT DISTINCT feed_id, instant,
           (sum(step) OVER (PARTITION BY feed_id ORDER BY instant))::BIGINT AS lag
    FROM (SELECT feed_id, answered_at AS instant, 1 AS step
          FROM sends WHERE outcome = 'confirmed' AND answered_at IS NOT NULL
          UNION ALL
          SELECT feed_id, last_processed_at, -1 FROM lake_rows)
), endings AS (
    SELECT *, min(instant) FILTER (lag <= 10) OVER (PARTITION BY feed_id ORDER BY instant DESC)
                  AS ended_at
    FROM lags
)
SELECT feed_id, min(instant) AS started_at, ended_at, max(lag) AS peak_lag,
       first(instant ORDER BY lag DESC, instant) AS peak_at
FROM endings
WHERE lag > 10
GROUP BY feed_id, ended_at
