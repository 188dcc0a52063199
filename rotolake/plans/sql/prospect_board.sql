SELECT p.minormasterid, p.mlbamid, p.player_name, p.position, p.overall_rank, p.org_rank,
       p.position_rank, p.fv, p.eta, r.league_id,
       coalesce(r.cbs_team_name, 'Free Agent') AS cbs_team_name, r.salary, r.contract_year
FROM prospects p
LEFT JOIN player_ids i ON i.mlb_id = p.mlbamid
LEFT JOIN rosters r ON r.cbs_id = i.cbs_id
WHERE p.season = 2024 AND p.mlbamid IS NOT NULL
