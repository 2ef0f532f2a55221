-- Each value is put in a list, so that null counts as a value of its own.
SELECT ticket_id, count(*) AS copies,
       concat_ws(',', if(count(DISTINCT [feed_id]) > 1, 'feed_id', NULL),
                      if(count(DISTINCT [client_id]) > 1, 'client_id', NULL),
                      if(count(DISTINCT [creation_date]) > 1, 'creation_date', NULL),
                      if(count(DISTINCT [request]) > 1, 'request', NULL),
                      if(count(DISTINCT [type]) > 1, 'type', NULL),
                      if(count(DISTINCT [priority]) > 1, 'priority', NULL)) AS differing,
       min(last_processed_at) AS first_stored_at, max(last_processed_at) AS last_stored_at
FROM lake_rows
WHERE ticket_id IS NOT NULL
GROUP BY ticket_id
HAVING differing <> ''
