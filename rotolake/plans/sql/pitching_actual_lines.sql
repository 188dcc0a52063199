SELECT season, CAST(mlb_id AS VARCHAR) AS mlb_id, name, ip, k_pct, era, whip, sv, hld, sv + hld AS solds
FROM pitching_actuals
