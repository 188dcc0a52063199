WITH docs AS (
    SELECT content,
           CAST(regexp_extract(path, '(\d{4})_keepers\(l(\d+)\)\.json$', 1) AS INTEGER) AS season,
           CAST(regexp_extract(path, '(\d{4})_keepers\(l(\d+)\)\.json$', 2) AS BIGINT) AS league_id
    FROM keeper_files
    WHERE json_valid(content) AND regexp_matches(path, '(\d{4})_keepers\(l(\d+)\)\.json$')
),
recs AS (
    SELECT league_id, season,
           unnest(CAST(json_extract(content, '$.body.keepers') AS JSON[])) AS k
    FROM docs
),
doc_rows AS (
    SELECT league_id, season, 'Keeper' AS draft_type, k->>'player_id' AS cbs_id,
           k->>'name' AS cbs_player_name, k->>'team_name' AS cbs_team_name,
           k->>'team_id' AS cbs_team_id, k->>'pri_pos' AS primary_position,
           TRY_CAST(k->>'salary' AS INTEGER) AS salary, CAST(NULL AS INTEGER) AS contract_year
    FROM recs
),
legacy AS (
    SELECT DISTINCT idLeague AS league_id, yearSeason AS season, typeTransaction AS draft_type,
           idPlayerCBS AS cbs_id, namePlayerCBS AS cbs_player_name, nameTeamCBS AS cbs_team_name,
           CAST(NULL AS VARCHAR) AS cbs_team_id, slugPositionCBS AS primary_position,
           salaryPlayer AS salary, contractPlayer AS contract_year
    FROM legacy_keepers
),
allk AS (SELECT * FROM doc_rows UNION ALL SELECT * FROM legacy)
SELECT league_id, season, draft_type, cbs_id, cbs_player_name, cbs_team_name, cbs_team_id,
       CASE WHEN primary_position IN ('LF', 'CF', 'RF') THEN 'OF' ELSE primary_position END AS primary_position,
       salary, contract_year
FROM allk
