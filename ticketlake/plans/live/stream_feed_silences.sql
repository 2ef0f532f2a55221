WITH stretches AS (
    SELECT feed_id, msg_time AS silent_from,
           lead(msg_time) OVER (PARTITION BY feed_id ORDER BY msg_time) AS resumed_at
    FROM (SELECT feed_id, msg_time FROM topic_messages SEMI JOIN feeds USING (feed_id)
          UNION
          SELECT feed_id, (SELECT min(msg_time) FROM topic_messages) FROM feeds)
)
SELECT *
FROM (SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(msg_time) FROM topic_messages)))
                - epoch_us(silent_from) AS silent_us
      FROM stretches)
WHERE silent_us > 43_200_000_000
