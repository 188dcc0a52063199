WITH cur AS (
    SELECT * FROM pit_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
)
SELECT projection_source, fangraphs_id, player_name, IP, W, SO, SV, HLD, SV + HLD AS SOLDS, ERA, WHIP
FROM cur
