WITH compared AS (
    SELECT save_id, feed_id, saved_at, confirmed AS audited,
           (SELECT count(*) FROM sends d
            WHERE d.feed_id = s.feed_id AND outcome = 'confirmed' AND answered_at <= saved_at)
               AS logged
    FROM parsed_saves s
    WHERE readable
)
SELECT save_id, feed_id, audited, logged, logged - audited AS drift,
       drift - lag(drift) OVER (PARTITION BY feed_id ORDER BY saved_at, save_id) AS drift_change
FROM compared
