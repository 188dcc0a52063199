WITH h AS ({historical_rosters_build}),
rp AS (SELECT * FROM h WHERE season < 2024 AND primary_position = 'RP'),
r AS (
    SELECT *,
      CAST(CASE WHEN salary IS NULL THEN count(salary) OVER (PARTITION BY league_id, season)
                    + row_number() OVER (PARTITION BY league_id, season, salary IS NULL ORDER BY cbs_id)
           ELSE rank() OVER (PARTITION BY league_id, season ORDER BY salary DESC NULLS LAST)
                + (count(*) OVER (PARTITION BY league_id, season, salary) - 1) / 2.0 END AS DOUBLE) AS salary_rank
    FROM rp
)
SELECT league_id, season, cbs_team_name, cbs_id, cbs_player_name, salary, salary_rank
FROM r WHERE salary_rank < 5
