WITH cur AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
),
fc AS (SELECT * FROM cur WHERE projection_source = 'Steamer'),
leagues AS (SELECT DISTINCT league_id FROM rosters),
owners AS (
    SELECT r.league_id, p.fangraphs_id, min(r.cbs_team_name) AS owner
    FROM rosters r JOIN player_ids p ON p.cbs_id = r.cbs_id
    WHERE p.fangraphs_id IS NOT NULL GROUP BY ALL
),
births AS (SELECT fangraphs_id, min(birthdate) AS birthdate FROM player_ids WHERE fangraphs_id IS NOT NULL GROUP BY ALL),
vals AS (
    SELECT playerid, pos, round_even(dollars, 1) AS dollars FROM ({valuation_ingest})
    WHERE projection_source = 'Steamer' AND stats_type = 'bat' AND teams = 12 AND budget = 270 AND bat_split = 60
)
SELECT l.league_id, f.projection_source, f.fangraphs_id, f.player_name,
       coalesce(o.owner, 'Free Agent') AS owner, v.pos,
       CAST(floor((CAST(strftime(DATE '2024-03-26', '%Y%m%d') AS INTEGER)
                   - CAST(strftime(b.birthdate, '%Y%m%d') AS INTEGER)) / 10000) AS INTEGER) AS age,
       v.dollars,
       round_even(f.G, 0) AS G, round_even(f.PA, 0) AS PA, round_even(f.AB, 0) AS AB,
       round_even(f.R, 0) AS R, round_even(f.HR, 0) AS HR, round_even(f.RBI, 0) AS RBI,
       round_even(f.SB, 0) AS SB, round_even(f.OBP, 3) AS OBP
FROM leagues l CROSS JOIN fc f
LEFT JOIN owners o ON o.league_id = l.league_id AND o.fangraphs_id = f.fangraphs_id
LEFT JOIN vals v ON v.playerid = f.fangraphs_id
LEFT JOIN births b ON b.fangraphs_id = f.fangraphs_id
