WITH h AS ({historical_rosters_build})
SELECT league_id, season, cbs_team_name,
       CASE WHEN count(salary) = count(*) THEN max(salary) END AS max_salary,
       CASE WHEN count(salary) = count(*) THEN count(*) FILTER (WHERE salary >= 30) END AS above_30,
       CASE WHEN count(salary) = count(*) THEN count(*) FILTER (WHERE salary >= 40) END AS above_40
FROM h WHERE season < 2024
GROUP BY league_id, season, cbs_team_name
