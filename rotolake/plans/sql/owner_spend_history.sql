WITH h AS ({historical_rosters_build}),
t AS (
    SELECT league_id, cbs_team_name, season,
           CASE WHEN count(salary) = count(*) THEN
                CAST(sum(CASE WHEN coalesce(primary_position IN ('SP', 'RP'), false) THEN 0 ELSE salary END) AS DOUBLE)
                / NULLIF(sum(salary), 0) END AS pct
    FROM h WHERE season BETWEEN 2019 AND 2023
    GROUP BY league_id, cbs_team_name, season
)
SELECT league_id, cbs_team_name,
       max(pct) FILTER (WHERE season = 2019) AS s2019, max(pct) FILTER (WHERE season = 2020) AS s2020,
       max(pct) FILTER (WHERE season = 2021) AS s2021, max(pct) FILTER (WHERE season = 2022) AS s2022,
       max(pct) FILTER (WHERE season = 2023) AS s2023
FROM t GROUP BY league_id, cbs_team_name
