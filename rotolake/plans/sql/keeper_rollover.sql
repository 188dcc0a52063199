WITH s1 AS (
    SELECT league_id, cbs_id, cbs_team_name, salary, contract_year,
           CASE WHEN cbs_team_name IS NULL OR contract_year = 3 THEN 0 ELSE salary + 5 END AS next_salary,
           CASE WHEN contract_year IN (3, 0) THEN 'Free Agent' ELSE cbs_team_name END AS next_owner
    FROM rosters
)
SELECT *, CASE WHEN contract_year = 3 THEN 0 WHEN next_owner IS NULL THEN 1 ELSE contract_year + 1 END AS next_contract_year
FROM s1
