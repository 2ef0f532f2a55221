WITH days AS (
    SELECT feed_id, last_processed_at::DATE AS processed_day, count(*) AS tickets,
           count(*) FILTER (last_processed_at < created_at) AS negative,
           list_sort(list(epoch_us(last_processed_at) - epoch_us(created_at))) AS latencies
    FROM first_tickets
    WHERE created_at IS NOT NULL
    GROUP BY feed_id, processed_day
)
SELECT feed_id, processed_day, tickets, negative,
       latencies[(tickets * 50 + 99) // 100] AS p50_us,
       latencies[(tickets * 95 + 99) // 100] AS p95_us,
       latencies[(tickets * 99 + 99) // 100] AS p99_us, latencies[tickets] AS max_us
FROM days
