SELECT league_id, season, cbs_team_name, listing_no, owner_name FROM historical_teams
QUALIFY row_number() OVER (PARTITION BY league_id, season, cbs_team_name ORDER BY listing_no) = 1
