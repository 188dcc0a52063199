WITH links AS (SELECT DISTINCT cbs_id, fangraphs_id FROM player_ids WHERE cbs_id IS NOT NULL AND fangraphs_id IS NOT NULL),
held AS (SELECT r.*, l.fangraphs_id FROM ({historical_rosters_build}) r JOIN links l USING (cbs_id))
SELECT p.minormasterid, p.season, h.league_id, h.cbs_id, h.draft_type,
       coalesce(p.playerid, p.minormasterid) AS fangraphs_id, p.player_name, p.position, p.overall_rank, p.org_rank,
       p.position_rank, p.fv, p.eta, h.cbs_team_name, h.salary, h.contract_year
FROM prospects p
LEFT JOIN held h ON h.season = p.season AND h.fangraphs_id = coalesce(p.playerid, p.minormasterid)
