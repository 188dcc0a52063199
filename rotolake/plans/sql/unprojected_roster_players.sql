WITH act AS ({active_roster}),
bat AS (SELECT DISTINCT fangraphs_id FROM bat_projections),
pit AS (SELECT DISTINCT fangraphs_id FROM pit_projections)
SELECT league_id, cbs_team_name, cbs_id, roster_group, fangraphs_id,
       CASE WHEN fangraphs_id IS NULL THEN 'no_id' ELSE 'no_forecast' END AS reason
FROM act a
WHERE (roster_group = 'Batters' AND NOT EXISTS (SELECT 1 FROM bat b WHERE b.fangraphs_id = a.fangraphs_id))
   OR (roster_group = 'Pitchers' AND NOT EXISTS (SELECT 1 FROM pit p WHERE p.fangraphs_id = a.fangraphs_id))
