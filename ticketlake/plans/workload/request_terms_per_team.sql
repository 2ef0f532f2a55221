WITH uses AS (
    SELECT ticket_id, support_team,
           unnest(regexp_extract_all(lower(nfc_normalize(request)), '\pL+')) AS term
    FROM first_tickets
), shares AS (
    SELECT support_team, term, count(DISTINCT ticket_id) AS tickets,
           tickets / sum(tickets) OVER (PARTITION BY term) AS team_share
    FROM uses
    WHERE length(term) >= 3
    GROUP BY support_team, term
)
SELECT support_team,
       (row_number() OVER (PARTITION BY support_team ORDER BY tickets DESC, term))::INT AS place,
       term, tickets, team_share
FROM shares
WHERE team_share > 0.5
QUALIFY place <= 20
