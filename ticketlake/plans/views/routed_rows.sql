-- Each lake row with its creation time, if valid, and its team.
SELECT lake_rows.*,
       CASE WHEN regexp_full_match(creation_date,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND creation_date >= '0001'
            THEN try_cast(creation_date AS TIMESTAMP) END AS created_at,
       coalesce(team, 'Support Clientèle') AS support_team
FROM lake_rows
LEFT JOIN known_types USING (type)
