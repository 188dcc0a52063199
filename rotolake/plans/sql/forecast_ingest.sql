WITH bat AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
),
pit AS (
    SELECT * FROM pit_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
)
SELECT 'bat' AS stats_type, projection_source, fangraphs_id, player_name, team, pulled_at,
       G, PA, AB, H, BB, HBP, SF, R, HR, RBI, SB, OBP, wRC_plus,
       CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS GS, CAST(NULL AS DOUBLE) AS W,
       CAST(NULL AS DOUBLE) AS ER, CAST(NULL AS DOUBLE) AS SO, CAST(NULL AS DOUBLE) AS SV,
       CAST(NULL AS DOUBLE) AS HLD, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS WHIP
FROM bat
UNION ALL
SELECT 'pit', projection_source, fangraphs_id, player_name, team, pulled_at,
       G, NULL, NULL, H, BB, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       IP, GS, W, ER, SO, SV, HLD, ERA, WHIP
FROM pit
