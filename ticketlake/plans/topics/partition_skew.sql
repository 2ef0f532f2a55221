WITH loads AS (
    SELECT feed_id, partition_no, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM topic_messages
    GROUP BY ALL
), top_keys AS (
    SELECT feed_id, partition_no, hex(msg_key) AS top_key_hex, count(*) AS uses
    FROM topic_messages
    WHERE octet_length(msg_key) > 0
    GROUP BY feed_id, partition_no, top_key_hex
    QUALIFY row_number() OVER (PARTITION BY feed_id, partition_no ORDER BY uses DESC, top_key_hex) = 1
)
SELECT loads.*, messages / avg(messages) OVER (PARTITION BY feed_id) AS load_ratio,
       top_key_hex, coalesce(uses, 0) AS top_key_messages
FROM loads
LEFT JOIN top_keys USING (feed_id, partition_no)
