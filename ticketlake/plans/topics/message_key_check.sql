SELECT feed_id, count(*) AS messages,
       count(*) FILTER (msg_key IS NULL OR octet_length(msg_key) = 0) AS no_key,
       count(*) FILTER (octet_length(msg_key) > 0 AND client_id IS NULL) AS no_client,
       count(*) FILTER (msg_key = encode(client_id::VARCHAR)) AS matching,
       messages - no_key - no_client - matching AS mismatching
FROM decoded_messages
GROUP BY feed_id
