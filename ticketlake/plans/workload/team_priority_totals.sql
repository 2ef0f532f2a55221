SELECT coalesce(team, 'ALL') AS support_team, coalesce(level, 'ALL') AS priority,
       count(*) AS tickets, count(DISTINCT client_id) AS client_count
FROM (SELECT support_team AS team, client_id,
             if(priority IN ('BASSE', 'MOYENNE', 'HAUTE', 'CRITIQUE'), priority, 'OTHER') AS level
      FROM first_tickets)
GROUP BY CUBE (team, level)
