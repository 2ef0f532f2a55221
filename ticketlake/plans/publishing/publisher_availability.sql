WITH spans AS (
    SELECT feed_id, started_at,
           coalesce(ended_at, (SELECT greatest(max(started_at), max(ended_at)) FROM publisher_runs))
               AS up_until
    FROM publisher_runs
    WHERE end_reason IS DISTINCT FROM 'no_broker' AND up_until > started_at
), pieces AS (
    SELECT feed_id, since,
           epoch_us(lead(since) OVER (PARTITION BY feed_id ORDER BY since)) - epoch_us(since) AS us
    FROM (SELECT feed_id, started_at AS since FROM spans UNION SELECT feed_id, up_until FROM spans)
), covered AS (
    SELECT *, (SELECT count(*) FROM spans s
               WHERE s.feed_id = p.feed_id AND started_at <= since AND since < up_until) AS running
    FROM pieces p
)
SELECT feed_id, runs, crashes,
       coalesce(sum(us) FILTER (running >= 1), 0)::BIGINT AS up_us,
       coalesce(sum(us) FILTER (running >= 2), 0)::BIGINT AS overlap_us,
       coalesce(sum(us) FILTER (running = 0), 0)::BIGINT AS down_us,
       coalesce(max(us) FILTER (running = 0), 0) AS longest_down_us
FROM (SELECT feed_id, count(*) AS runs, count(*) FILTER (end_reason = 'crashed') AS crashes
      FROM publisher_runs GROUP BY feed_id)
LEFT JOIN covered USING (feed_id)
GROUP BY feed_id, runs, crashes
