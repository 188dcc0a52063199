WITH v AS ({valuation_ingest}),
later AS (
    SELECT *, left(projection_source, length(projection_source) - 6) AS source FROM v
    WHERE ends_with(projection_source, ' (RoS)')
),
responses AS (SELECT DISTINCT request_id, source, stats_type, teams, budget, bat_split FROM later),
earlier AS (
    SELECT r.request_id, v.playerid, v.player_name, v.dollars
    FROM responses r JOIN v ON v.projection_source = r.source AND v.stats_type = r.stats_type
        AND v.teams = r.teams AND v.budget = r.budget AND v.bat_split = r.bat_split
),
players AS (SELECT request_id, playerid FROM later UNION SELECT request_id, playerid FROM earlier)
SELECT request_id, r.source AS projection_source, r.stats_type, r.teams, r.budget, r.bat_split, p.playerid,
       coalesce(l.player_name, e.player_name) AS player_name, e.dollars AS preseason_dollars, l.dollars,
       l.dollars - e.dollars AS change
FROM players p JOIN responses r USING (request_id)
LEFT JOIN later l USING (request_id, playerid) LEFT JOIN earlier e USING (request_id, playerid)
