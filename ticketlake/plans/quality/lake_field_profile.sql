SELECT processed_day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM (SELECT last_processed_at::DATE AS processed_day,
             unnest(['ticket_id', 'client_id', 'creation_date', 'request', 'type', 'priority']) AS field,
             unnest([ticket_id, client_id::VARCHAR, creation_date, request, type, priority]) AS value
      FROM lake_rows)
GROUP BY processed_day, field
