WITH cur AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id
                               ORDER BY pulled_at DESC) = 1
),
batters AS (
    SELECT r.league_id, r.cbs_team_name, p.fangraphs_id
    FROM rosters r LEFT JOIN player_ids p ON p.cbs_id = r.cbs_id
    WHERE r.roster_status = 'A' AND r.eligible_position IS NOT NULL
      AND r.eligible_position <> 'P'
),
j AS (
    SELECT b.league_id, b.cbs_team_name, c.projection_source,
           CAST(c.H AS DECIMAL(28,6)) AS H, CAST(c.BB AS DECIMAL(28,6)) AS BB,
           CAST(c.HBP AS DECIMAL(28,6)) AS HBP, CAST(c.AB AS DECIMAL(28,6)) AS AB,
           CAST(c.SF AS DECIMAL(28,6)) AS SF, CAST(c.PA AS DECIMAL(28,6)) AS PA,
           CAST(c.R AS DECIMAL(28,6)) AS R, CAST(c.HR AS DECIMAL(28,6)) AS HR,
           CAST(c.RBI AS DECIMAL(28,6)) AS RBI, CAST(c.SB AS DECIMAL(28,6)) AS SB
    FROM batters b LEFT JOIN cur c ON c.fangraphs_id = b.fangraphs_id
),
tot AS (
    SELECT league_id, projection_source, cbs_team_name,
           CASE WHEN count(H) = count(*) THEN sum(H) END AS H,
           CASE WHEN count(BB) = count(*) THEN sum(BB) END AS BB,
           CASE WHEN count(HBP) = count(*) THEN sum(HBP) END AS HBP,
           CASE WHEN count(AB) = count(*) THEN sum(AB) END AS AB,
           CASE WHEN count(SF) = count(*) THEN sum(SF) END AS SF,
           CASE WHEN count(PA) = count(*) THEN sum(PA) END AS PA,
           CASE WHEN count(R) = count(*) THEN sum(R) END AS R,
           CASE WHEN count(HR) = count(*) THEN sum(HR) END AS HR,
           CASE WHEN count(RBI) = count(*) THEN sum(RBI) END AS RBI,
           CASE WHEN count(SB) = count(*) THEN sum(SB) END AS SB
    FROM j GROUP BY ALL
),
rounded AS (
    SELECT league_id, projection_source, cbs_team_name,
           CAST(round_even(PA, 0) AS DOUBLE) AS PA, CAST(round_even(AB, 0) AS DOUBLE) AS AB,
           CAST(round_even(R, 0) AS DOUBLE) AS R, CAST(round_even(HR, 0) AS DOUBLE) AS HR,
           CAST(round_even(RBI, 0) AS DOUBLE) AS RBI, CAST(round_even(SB, 0) AS DOUBLE) AS SB,
           round_even(CAST(H + BB + HBP AS DOUBLE)
                      / NULLIF(CAST(AB + BB + HBP + SF AS DOUBLE), 0), 3) AS OBP
    FROM tot
),
pts AS (
    SELECT *,
      CASE WHEN R IS NULL THEN count(R) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, R IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY R) + (count(*) OVER (PARTITION BY league_id, projection_source, R) - 1) / 2.0 END AS R_points,
      CASE WHEN HR IS NULL THEN count(HR) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, HR IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY HR) + (count(*) OVER (PARTITION BY league_id, projection_source, HR) - 1) / 2.0 END AS HR_points,
      CASE WHEN RBI IS NULL THEN count(RBI) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, RBI IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY RBI) + (count(*) OVER (PARTITION BY league_id, projection_source, RBI) - 1) / 2.0 END AS RBI_points,
      CASE WHEN SB IS NULL THEN count(SB) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, SB IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY SB) + (count(*) OVER (PARTITION BY league_id, projection_source, SB) - 1) / 2.0 END AS SB_points,
      CASE WHEN OBP IS NULL THEN count(OBP) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, OBP IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (g ORDER BY OBP) + (count(*) OVER (PARTITION BY league_id, projection_source, OBP) - 1) / 2.0 END AS OBP_points
    FROM rounded
    WINDOW g AS (PARTITION BY league_id, projection_source)
),
tp AS (
    SELECT *, CAST(R_points + HR_points + RBI_points + SB_points + OBP_points AS DOUBLE) AS bat_points
    FROM pts
)
SELECT league_id, projection_source, cbs_team_name, PA, AB, R, HR, RBI, SB, OBP,
       CAST(R_points AS DOUBLE) AS R_points, CAST(HR_points AS DOUBLE) AS HR_points,
       CAST(RBI_points AS DOUBLE) AS RBI_points, CAST(SB_points AS DOUBLE) AS SB_points,
       CAST(OBP_points AS DOUBLE) AS OBP_points, bat_points,
       CAST(rank() OVER (PARTITION BY league_id, projection_source ORDER BY bat_points DESC)
            + (count(*) OVER (PARTITION BY league_id, projection_source, bat_points) - 1) / 2.0
            AS DOUBLE) AS bat_rank
FROM tp
