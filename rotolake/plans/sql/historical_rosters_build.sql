WITH latest AS (
    SELECT * FROM auction_results
    QUALIFY row_number() OVER (PARTITION BY league_id, season, cbs_id ORDER BY recorded_at DESC) = 1
),
bought AS (
    SELECT league_id, season,
           upper(substr(trim(draft_type), 1, 1)) || lower(substr(trim(draft_type), 2)) AS draft_type,
           cbs_id, cbs_player_name, trim(cbs_team_name) AS cbs_team_name,
           CASE WHEN primary_position IN ('LF', 'CF', 'RF') THEN 'OF' ELSE primary_position END AS primary_position,
           salary, contract_year
    FROM latest
),
kept AS (
    SELECT league_id, season, draft_type, cbs_id, cbs_player_name, trim(cbs_team_name) AS cbs_team_name,
           primary_position, salary, contract_year
    FROM ({keeper_history_build})
)
SELECT * FROM bought UNION ALL SELECT * FROM kept
