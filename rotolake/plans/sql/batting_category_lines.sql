WITH cur AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
)
SELECT projection_source, fangraphs_id, player_name, PA, AB, H, BB, HBP, SF, R, HR, RBI, SB, OBP
FROM cur
