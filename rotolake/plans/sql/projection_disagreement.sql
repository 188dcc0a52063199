WITH cur AS (
    SELECT * FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
),
g AS (
    SELECT player_name,
           bool_and(coalesce(PA >= 400, false)) AS all_pa,
           count(*) FILTER (WHERE projection_source IN ('ZiPS', 'Steamer', 'THE BAT')) AS n,
           count(wRC_plus) FILTER (WHERE projection_source IN ('ZiPS', 'Steamer', 'THE BAT')) AS present,
           stddev_samp(wRC_plus) FILTER (WHERE projection_source IN ('ZiPS', 'Steamer', 'THE BAT')) AS sd
    FROM cur GROUP BY player_name
)
SELECT player_name, CASE WHEN present = n AND n >= 2 THEN sd END AS wrc_sd
FROM g WHERE all_pa AND n > 0
