SELECT feed_id, coalesce(created_at, last_processed_at)::DATE AS created_day, support_team,
       count(*) AS row_count, count(*) FILTER (priority = 'CRITIQUE') AS critical,
       count(*) FILTER (last_processed_at::DATE > created_at::DATE) AS late_rows,
       max(last_processed_at) AS updated_at
FROM routed_rows
GROUP BY feed_id, created_day, support_team
