WITH rerouted AS (
    SELECT support_team, coalesce(target_team, 'Support Clientèle') AS new_team
    FROM first_tickets
    LEFT JOIN routing_rules
        ON valid_to IS NULL
       AND (match_type IS NULL OR match_type = type)
       AND (match_priority IS NULL OR match_priority = priority)
       AND (match_text IS NULL OR contains(request, match_text))
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_rank, rule_id) = 1
)
SELECT support_team, new_team, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY support_team) AS share
FROM rerouted
GROUP BY support_team, new_team
