SELECT p.mlb_id, p.cbs_id, p.fangraphs_id, p.name, p.birthdate, r.league_id, r.cbs_team_name,
       r.cbs_logo_url,
       CASE WHEN r.position IN ('LF', 'CF', 'RF') THEN 'OF' ELSE r.position END AS position,
       r.eligible_position, r.salary, r.contract_year
FROM player_ids p LEFT JOIN rosters r ON r.cbs_id = p.cbs_id
