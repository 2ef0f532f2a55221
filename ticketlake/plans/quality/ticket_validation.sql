SELECT row_id, rule, feed_id
FROM (
    SELECT row_id, feed_id, unnest([
        if(regexp_full_match(ticket_id,
               '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'),
           NULL, 'ticket_id'),
        if(client_id BETWEEN 1000 AND 9999, NULL, 'client_id'),
        if(created_at IS NOT NULL, NULL, 'creation_date'),
        if(created_at > last_processed_at, 'future', NULL),
        if(regexp_matches(request, '[^ ]'), NULL, 'request'),
        if(type IN (SELECT type FROM known_types), NULL, 'type'),
        if(priority IN ('BASSE', 'MOYENNE', 'HAUTE', 'CRITIQUE'), NULL, 'priority')]) AS rule
    FROM routed_rows
)
WHERE rule IS NOT NULL
