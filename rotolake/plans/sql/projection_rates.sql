WITH cur AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
)
SELECT projection_source, fangraphs_id, player_name, PA,
       PA / NULLIF(G, 0) AS PA_G, AB / NULLIF(PA, 0) AS AB_PA, H / NULLIF(PA, 0) AS H_PA,
       R / NULLIF(PA, 0) AS R_PA, HR / NULLIF(PA, 0) AS HR_PA, RBI / NULLIF(PA, 0) AS RBI_PA,
       SB / NULLIF(PA, 0) AS SB_PA
FROM cur
