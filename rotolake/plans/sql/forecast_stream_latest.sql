SELECT projection_source, fangraphs_id, player_name, pulled_at, PA, R, HR, RBI, SB, OBP
FROM ({forecast_ingest}) WHERE stats_type = 'bat'
