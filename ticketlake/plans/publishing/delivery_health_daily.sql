WITH days AS (
    SELECT feed_id, sent_at::DATE AS sent_day, count(*) AS attempts,
           count(*) FILTER (outcome = 'error') AS errors,
           list_sort(list(epoch_us(answered_at) - epoch_us(sent_at))
               FILTER (outcome = 'confirmed' AND answered_at IS NOT NULL)) AS acks
    FROM sends
    GROUP BY feed_id, sent_day
), causes AS (
    SELECT feed_id, sent_at::DATE AS sent_day, error_kind AS top_error
    FROM sends
    WHERE outcome = 'error' AND error_kind IS NOT NULL
    GROUP BY feed_id, sent_day, error_kind
    QUALIFY row_number() OVER (PARTITION BY feed_id, sent_day ORDER BY count(*) DESC, error_kind) = 1
)
SELECT feed_id, sent_day, attempts, errors, errors / attempts AS error_rate, top_error,
       acks[(len(acks) * 50 + 99) // 100] AS ack_p50_us,
       acks[(len(acks) * 95 + 99) // 100] AS ack_p95_us
FROM days
LEFT JOIN causes USING (feed_id, sent_day)
