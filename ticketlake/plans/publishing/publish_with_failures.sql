WITH possible AS (
    SELECT entry_id, run_no, feed_id, ticket_id,
           CASE WHEN feed_id NOT IN (SELECT feed_id FROM feeds) THEN 'unknown_topic'
                WHEN strlen(request) > size_limit THEN 'too_large' END AS error_kind
    FROM (SELECT *, unnest([1, 2]) AS run_no, unnest([4096, 16384]) AS size_limit
          FROM outbox_entries)
), tried AS (
    SELECT * FROM possible
    QUALIFY run_no = 1 OR lag(error_kind) OVER (PARTITION BY entry_id ORDER BY run_no) IS NOT NULL
)
SELECT entry_id, run_no, feed_id, ticket_id,
       if(error_kind IS NULL, 'confirmed', 'error') AS outcome, error_kind,
       count(*) OVER feed AS sent_attempts,
       count(*) FILTER (error_kind IS NULL) OVER feed AS confirmed,
       count(error_kind) OVER feed AS errors,
       count(*) FILTER (error_kind IS NULL) OVER feed AS published
FROM tried
WINDOW feed AS (PARTITION BY feed_id)
