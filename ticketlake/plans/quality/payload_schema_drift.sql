SELECT name AS field_name, kind AS value_kind, count(*) AS messages,
       count(DISTINCT feed_id) AS feed_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       name = 'client_id' AND kind IN ('integer', 'null')
           OR name IN ('ticket_id', 'creation_date', 'request', 'type', 'priority')
              AND kind IN ('string', 'null') AS expected
FROM message_fields
GROUP BY name, kind
