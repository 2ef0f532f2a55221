SELECT row_id, feed_id, ticket_id, client_id, created_at,
       nullif(trim(regexp_replace(nfc_normalize(request), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' '), '')
           AS request,
       k.type, p.priority
FROM routed_rows r
LEFT JOIN known_types k ON lower(strip_accents(trim(r.type, ' '))) = lower(strip_accents(k.type))
LEFT JOIN (VALUES ('BASSE'), ('MOYENNE'), ('HAUTE'), ('CRITIQUE')) AS p(priority)
    ON lower(strip_accents(trim(r.priority, ' '))) = lower(p.priority)
WHERE ticket_id IS NOT NULL
