-- Each message with its six ticket fields and its team.
SELECT m.*, t.* EXCLUDE (feed_id, partition_no, msg_offset),
       CASE WHEN regexp_full_match(creation_date,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND creation_date >= '0001'
            THEN try_cast(creation_date AS TIMESTAMP) END AS created_at,
       coalesce(team, 'Support Clientèle') AS support_team
FROM topic_messages m
LEFT JOIN (
    SELECT feed_id, partition_no, msg_offset,
           max(text) FILTER (name = 'ticket_id') AS ticket_id,
           try_cast(max(text) FILTER (name = 'client_id' AND kind = 'integer') AS INT) AS client_id,
           max(text) FILTER (name = 'creation_date') AS creation_date,
           max(text) FILTER (name = 'request') AS request,
           max(text) FILTER (name = 'type') AS type,
           max(text) FILTER (name = 'priority') AS priority
    FROM message_fields
    GROUP BY ALL
) t USING (feed_id, partition_no, msg_offset)
LEFT JOIN known_types USING (type)
