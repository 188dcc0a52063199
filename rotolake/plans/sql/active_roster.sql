SELECT r.league_id, r.cbs_team_name, r.cbs_logo_url, r.cbs_id, r.name, r.position,
       r.eligible_position,
       CASE WHEN r.eligible_position = 'P' THEN 'Pitchers'
            WHEN r.eligible_position IS NOT NULL THEN 'Batters' END AS roster_group,
       p.mlb_id, p.fangraphs_id
FROM rosters r
LEFT JOIN player_ids p ON p.cbs_id = r.cbs_id
WHERE r.roster_status = 'A'
