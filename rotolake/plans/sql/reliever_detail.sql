SELECT r.league_id, r.season, r.draft_type, r.cbs_id, p.mlb_id, p.fangraphs_id, r.cbs_team_name, r.cbs_player_name,
       r.salary, r.contract_year, a.ip, a.k_pct, a.era, a.whip, a.sv, a.hld, a.sv + a.hld AS solds
FROM ({historical_rosters_build}) r
LEFT JOIN player_ids p ON p.cbs_id = r.cbs_id
LEFT JOIN pitching_actuals a ON a.season = r.season AND CAST(a.mlb_id AS VARCHAR) = p.mlb_id
WHERE r.season IN (2022, 2023) AND r.primary_position = 'RP'
