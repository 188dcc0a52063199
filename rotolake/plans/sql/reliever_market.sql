WITH h AS ({historical_rosters_build})
SELECT league_id, season,
       CASE WHEN count(salary) = count(*) THEN avg(salary) END AS avg_salary,
       CASE WHEN count(salary) = count(*) THEN max(salary) END AS max_salary,
       CASE WHEN count(salary) = count(*) THEN count(*) FILTER (WHERE salary >= 10) END AS n_10,
       CASE WHEN count(salary) = count(*) THEN count(*) FILTER (WHERE salary >= 15) END AS n_15,
       CASE WHEN count(salary) = count(*) THEN count(*) FILTER (WHERE salary >= 20) END AS n_20
FROM h WHERE season BETWEEN 2021 AND 2023 AND primary_position = 'RP'
GROUP BY league_id, season
