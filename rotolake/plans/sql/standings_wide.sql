WITH s AS ({standings_history_load})
SELECT league_id, season, cbs_team_name,
       max(value) FILTER (WHERE stat_type = 'R') AS r, max(value) FILTER (WHERE stat_type = 'HR') AS hr,
       max(value) FILTER (WHERE stat_type = 'RBI') AS rbi, max(value) FILTER (WHERE stat_type = 'SB') AS sb,
       max(value) FILTER (WHERE stat_type = 'OBP') AS obp, max(value) FILTER (WHERE stat_type = 'W') AS w,
       max(value) FILTER (WHERE stat_type = 'K') AS k, max(value) FILTER (WHERE stat_type = 'S+HD') AS s_hd,
       max(value) FILTER (WHERE stat_type = 'ERA') AS era, max(value) FILTER (WHERE stat_type = 'WHIP') AS whip
FROM s GROUP BY league_id, season, cbs_team_name
