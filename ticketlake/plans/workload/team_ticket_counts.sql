SELECT support_team, count(*) AS messages, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT client_id) AS client_count,
       count(*) / (SELECT count(*) FROM topic_messages) AS share
FROM decoded_messages
GROUP BY support_team
