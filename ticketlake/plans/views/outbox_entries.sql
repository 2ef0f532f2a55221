-- Each outbox entry once, with its creation time as text.
SELECT DISTINCT *,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS creation_date
FROM outbox_tickets
