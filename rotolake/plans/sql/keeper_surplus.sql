WITH v AS (
    SELECT * FROM ({valuation_ingest})
    WHERE teams = 12 AND budget = 270 AND bat_split = 60 AND projection_source IS NOT NULL
),
k AS (SELECT * FROM ({keeper_history_build}) WHERE season = 2024)
SELECT k.league_id, k.cbs_id, k.cbs_team_name, v.request_id, v.projection_source, k.salary,
       v.dollars, v.dollars - k.salary AS diff
FROM k JOIN player_ids p ON p.cbs_id = k.cbs_id
       JOIN v ON v.playerid = p.fangraphs_id
