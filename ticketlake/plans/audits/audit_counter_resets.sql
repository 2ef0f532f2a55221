WITH steps AS (
    SELECT *, lag(confirmed) OVER (PARTITION BY feed_id ORDER BY saved_at, save_id) AS earlier
    FROM parsed_saves
    WHERE readable
)
SELECT feed_id, count(*) AS saves, count(*) FILTER (confirmed < earlier) AS resets,
       max(saved_at) FILTER (confirmed < earlier) AS last_reset_at,
       last(confirmed ORDER BY saved_at, save_id) AS latest_confirmed,
       (latest_confirmed + coalesce(sum(earlier) FILTER (confirmed < earlier), 0))::BIGINT
           AS corrected_confirmed
FROM steps
GROUP BY feed_id
