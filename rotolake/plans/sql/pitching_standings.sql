WITH cur AS (
    SELECT * FROM pit_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id
                               ORDER BY pulled_at DESC) = 1
),
pitchers AS (
    SELECT r.league_id, r.cbs_team_name, p.fangraphs_id
    FROM rosters r LEFT JOIN player_ids p ON p.cbs_id = r.cbs_id
    WHERE r.roster_status = 'A' AND r.eligible_position = 'P'
),
j AS (
    SELECT b.league_id, b.cbs_team_name, c.projection_source,
           CAST(c.IP AS DECIMAL(28,6)) AS IP, CAST(c.H AS DECIMAL(28,6)) AS H,
           CAST(c.BB AS DECIMAL(28,6)) AS BB, CAST(c.W AS DECIMAL(28,6)) AS W,
           CAST(c.ER AS DECIMAL(28,6)) AS ER, CAST(c.SO AS DECIMAL(28,6)) AS SO,
           CAST(c.SV AS DECIMAL(28,6)) AS SV, CAST(c.HLD AS DECIMAL(28,6)) AS HLD
    FROM pitchers b LEFT JOIN cur c ON c.fangraphs_id = b.fangraphs_id
),
tot AS (
    SELECT league_id, projection_source, cbs_team_name,
           CASE WHEN count(IP) = count(*) THEN sum(IP) END AS IP,
           CASE WHEN count(H) = count(*) THEN sum(H) END AS H,
           CASE WHEN count(BB) = count(*) THEN sum(BB) END AS BB,
           CASE WHEN count(W) = count(*) THEN sum(W) END AS W,
           CASE WHEN count(ER) = count(*) THEN sum(ER) END AS ER,
           CASE WHEN count(SO) = count(*) THEN sum(SO) END AS SO,
           CASE WHEN count(SV) = count(*) THEN sum(SV) END AS SV,
           CASE WHEN count(HLD) = count(*) THEN sum(HLD) END AS HLD
    FROM j GROUP BY ALL
),
rounded AS (
    SELECT league_id, projection_source, cbs_team_name,
           CAST(IP AS DOUBLE) AS IP,
           CAST(round_even(W, 0) AS DOUBLE) AS W, CAST(round_even(SO, 0) AS DOUBLE) AS SO,
           CAST(round_even(SV + HLD, 0) AS DOUBLE) AS SOLDS,
           round_even(CAST(ER * 9 AS DOUBLE) / NULLIF(CAST(IP AS DOUBLE), 0), 2) AS ERA,
           round_even(CAST(BB + H AS DOUBLE) / NULLIF(CAST(IP AS DOUBLE), 0), 2) AS WHIP
    FROM tot
),
pts AS (
    SELECT *,
      CASE WHEN W IS NULL THEN count(W) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, W IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY W) + (count(*) OVER (PARTITION BY league_id, projection_source, W) - 1) / 2.0 END AS W_points,
      CASE WHEN SO IS NULL THEN count(SO) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, SO IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY SO) + (count(*) OVER (PARTITION BY league_id, projection_source, SO) - 1) / 2.0 END AS SO_points,
      CASE WHEN SOLDS IS NULL THEN count(SOLDS) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, SOLDS IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY SOLDS) + (count(*) OVER (PARTITION BY league_id, projection_source, SOLDS) - 1) / 2.0 END AS SOLDS_points,
      CASE WHEN ERA IS NULL THEN count(ERA) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, ERA IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY ERA DESC) + (count(*) OVER (PARTITION BY league_id, projection_source, ERA) - 1) / 2.0 END AS ERA_points,
      CASE WHEN WHIP IS NULL THEN count(WHIP) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, WHIP IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY WHIP DESC) + (count(*) OVER (PARTITION BY league_id, projection_source, WHIP) - 1) / 2.0 END AS WHIP_points
    FROM rounded
    WINDOW g AS (PARTITION BY league_id, projection_source)
),
tp AS (
    SELECT *, CAST(W_points + SO_points + SOLDS_points + ERA_points + WHIP_points AS DOUBLE) AS pitch_points
    FROM pts
)
SELECT league_id, projection_source, cbs_team_name, IP, W, SO, SOLDS, ERA, WHIP,
       CAST(W_points AS DOUBLE) AS W_points, CAST(SO_points AS DOUBLE) AS SO_points,
       CAST(SOLDS_points AS DOUBLE) AS SOLDS_points, CAST(ERA_points AS DOUBLE) AS ERA_points,
       CAST(WHIP_points AS DOUBLE) AS WHIP_points, pitch_points,
       CAST(rank() OVER (PARTITION BY league_id, projection_source ORDER BY pitch_points DESC)
            + (count(*) OVER (PARTITION BY league_id, projection_source, pitch_points) - 1) / 2.0
            AS DOUBLE) AS pitch_rank
FROM tp
