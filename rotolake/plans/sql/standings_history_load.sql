SELECT league_id, season, cbs_team_name, stat_type, value, stat_rank, scraped_at
FROM team_standings
QUALIFY row_number() OVER (PARTITION BY league_id, season, cbs_team_name, stat_type ORDER BY scraped_at) = 1
