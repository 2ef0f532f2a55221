WITH newest AS (
    SELECT * FROM parsed_saves WHERE readable
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT f.feed_id, n.save_id, n.saved_at, coalesce(n.confirmed, 0) AS confirmed,
       (SELECT count(*) FROM audit_saves s
        WHERE s.feed_id = f.feed_id
          AND (n.save_id IS NULL OR (s.saved_at, s.save_id) > (n.saved_at, n.save_id)))
           AS skipped_saves
FROM feeds f
LEFT JOIN newest n USING (feed_id)
