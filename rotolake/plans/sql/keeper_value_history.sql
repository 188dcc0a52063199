WITH kept AS (SELECT * FROM ({keeper_history_build}) WHERE season BETWEEN 2019 AND 2023),
links AS (SELECT DISTINCT cbs_id, fangraphs_id FROM player_ids WHERE cbs_id IS NOT NULL AND fangraphs_id IS NOT NULL),
counts AS (SELECT league_id, season, count(*) AS keepers FROM kept GROUP BY ALL)
SELECT k.league_id, k.season, v.teams, v.budget, v.bat_split, any_value(c.keepers) AS keepers, count(*) AS valued,
       sum(k.salary)::BIGINT AS salary, round(sum(v.dollars::DECIMAL(28, 12)), 2)::DOUBLE AS dollars,
       round(sum(v.dollars::DECIMAL(28, 12)) - sum(k.salary), 2)::DOUBLE AS surplus
FROM kept k JOIN counts c USING (league_id, season) JOIN links l USING (cbs_id)
JOIN ({valuation_ingest}) v ON v.playerid = l.fangraphs_id AND v.projection_source = k.season || ' YTD'
WHERE k.salary IS NOT NULL AND v.dollars IS NOT NULL
GROUP BY k.league_id, k.season, v.teams, v.budget, v.bat_split
