SELECT league_id, season, cbs_id, cbs_team_name, primary_position, salary, recorded_at
FROM (
    SELECT league_id, season, cbs_id, trim(cbs_team_name) AS cbs_team_name,
           CASE WHEN primary_position IN ('LF', 'CF', 'RF') THEN 'OF' ELSE primary_position END AS primary_position,
           salary, recorded_at
    FROM auction_results
    QUALIFY row_number() OVER (PARTITION BY league_id, season, cbs_id ORDER BY recorded_at DESC) = 1
)
