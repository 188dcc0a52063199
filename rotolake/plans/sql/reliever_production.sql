WITH h AS ({historical_rosters_build}),
rp AS (
    SELECT h.league_id, h.season, h.cbs_team_name, h.cbs_id, p.mlb_id
    FROM h LEFT JOIN player_ids p ON p.cbs_id = h.cbs_id
    WHERE h.season BETWEEN 2018 AND 2023 AND h.primary_position = 'RP'
),
j AS (
    SELECT rp.*, a.sv, a.sv + a.hld AS solds
    FROM rp LEFT JOIN pitching_actuals a ON a.season = rp.season AND CAST(a.mlb_id AS VARCHAR) = rp.mlb_id
)
SELECT league_id, season, cbs_team_name, count(DISTINCT cbs_id) AS rp_count,
       CASE WHEN count(sv) = count(*) THEN CAST(sum(sv) AS BIGINT) END AS sv,
       CASE WHEN count(solds) = count(*) THEN CAST(sum(solds) AS BIGINT) END AS solds
FROM j GROUP BY ALL
