-- The known ticket types in their listed order, each with its team.
SELECT *
FROM (VALUES (1, 'Problème Technique', 'Support Technique'),
             (2, 'Facturation', 'Support Compta'),
             (3, 'Demande Info', 'Support Clientèle'),
             (4, 'Connexion', 'Support Réseau'),
             (5, 'Panne Matérielle', 'Support Technique')) AS listed(place, type, team)
