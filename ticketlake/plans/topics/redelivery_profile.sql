WITH versions AS (
    SELECT feed_id, count(*) AS copies, count(DISTINCT partition_no) AS partitions,
           epoch_us(max(msg_time)) - epoch_us(min(msg_time)) AS spread_us
    FROM decoded_messages
    WHERE ticket_id IS NOT NULL
    GROUP BY feed_id, ticket_id, client_id, creation_date, request, type, priority
)
SELECT feed_id, count(*) AS tickets, count(*) FILTER (copies > 1) AS redelivered,
       count(*) FILTER (partitions > 1) AS across_partitions,
       sum(copies - 1)::BIGINT AS surplus_messages, max(copies) AS most_copies,
       max(spread_us) AS longest_spread_us
FROM versions
GROUP BY feed_id
