WITH checked AS (
    SELECT * FROM lake_files f
    WHERE is_committed AND until_offset IS NOT NULL
      AND from_offset >= (SELECT min(msg_offset) FROM topic_messages m
                          WHERE m.feed_id = f.feed_id AND m.partition_no = f.partition_no)
), copies AS (
    SELECT file_id, feed_id, sum(in_topic) AS in_topic, sum(1 - in_topic) AS in_lake
    FROM (SELECT file_id, feed_id, 1 AS in_topic,
                 ticket_id, client_id, creation_date, request, type, priority
          FROM checked JOIN decoded_messages USING (feed_id, partition_no)
          WHERE from_offset <= msg_offset AND msg_offset < until_offset
          UNION ALL
          SELECT file_id, checked.feed_id, 0,
                 ticket_id, client_id, creation_date, request, type, priority
          FROM checked JOIN lake_rows USING (file_id))
    GROUP BY file_id, feed_id, ticket_id, client_id, creation_date, request, type, priority
)
SELECT file_id, feed_id, sum(in_topic)::BIGINT AS messages, sum(in_lake)::BIGINT AS stored,
       sum(greatest(in_topic - in_lake, 0))::BIGINT AS only_in_topic,
       sum(greatest(in_lake - in_topic, 0))::BIGINT AS only_in_lake
FROM copies
GROUP BY file_id, feed_id
HAVING bool_or(in_topic <> in_lake)
