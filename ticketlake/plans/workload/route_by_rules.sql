SELECT row_id, ticket_id, rule_id, coalesce(target_team, 'Support Clientèle') AS support_team
FROM lake_rows
LEFT JOIN routing_rules
    ON last_processed_at >= valid_from
   AND (valid_to IS NULL OR last_processed_at < valid_to)
   AND (match_type IS NULL OR match_type = type)
   AND (match_priority IS NULL OR match_priority = priority)
   AND (match_text IS NULL OR contains(request, match_text))
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_rank, rule_id) = 1
