WITH docs AS (
    SELECT content,
           CAST(regexp_extract(path, '(\d{4})_keepers\(l(\d+)\)\.json$', 1) AS INTEGER) AS season,
           CAST(regexp_extract(path, '(\d{4})_keepers\(l(\d+)\)\.json$', 2) AS BIGINT) AS league_id
    FROM keeper_files
    WHERE json_valid(content) AND regexp_matches(path, '(\d{4})_keepers\(l(\d+)\)\.json$')
),
recs AS (
    SELECT league_id, season, unnest(CAST(json_extract(content, '$.body.keepers') AS JSON[])) AS k
    FROM docs
),
names AS (
    SELECT DISTINCT league_id, k->>'team_id' AS cbs_team_id, season, k->>'team_name' AS team_name
    FROM recs
)
SELECT n.*, c.n_names
FROM names n
LEFT JOIN (SELECT league_id, cbs_team_id, count(DISTINCT team_name) AS n_names
           FROM names GROUP BY ALL) c
  ON c.league_id = n.league_id AND c.cbs_team_id IS NOT DISTINCT FROM n.cbs_team_id
