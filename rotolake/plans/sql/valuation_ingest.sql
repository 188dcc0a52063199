WITH ok AS (
    SELECT * FROM valuation_payloads
    WHERE CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
               THEN json_array_length(body, '$.data') > 0 ELSE false END
    QUALIFY row_number() OVER (PARTITION BY source_code, stats_type, teams, budget, bat_split
                               ORDER BY fetched_at DESC, request_id DESC) = 1
),
d AS (
    SELECT request_id, source_code, stats_type, teams, budget, bat_split,
           unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e
    FROM ok
)
SELECT request_id,
       CASE source_code
         WHEN 'atc' THEN 'ATC' WHEN 'fangraphsdc' THEN 'Depth Charts' WHEN 'fan' THEN 'Fans'
         WHEN 'steamer' THEN 'Steamer' WHEN 'steamer600' THEN 'Steamer600'
         WHEN 'thebat' THEN 'THE BAT' WHEN 'thebatx' THEN 'THE BAT X' WHEN 'zips' THEN 'ZiPS'
         WHEN 'zipsdc' THEN 'ZiPS DC' WHEN 'rfangraphsdc' THEN 'Depth Charts (RoS)'
         WHEN 'rsteamer' THEN 'Steamer (RoS)' WHEN 'steamerr' THEN 'Steamer (RoS)'
         WHEN 'rthebat' THEN 'THE BAT (RoS)' WHEN 'rthebatx' THEN 'THE BAT X (RoS)'
         WHEN 'rzips' THEN 'ZiPS (RoS)'
         WHEN '2019' THEN '2019 YTD' WHEN '2020' THEN '2020 YTD' WHEN '2021' THEN '2021 YTD'
         WHEN '2022' THEN '2022 YTD' WHEN '2023' THEN '2023 YTD' END AS projection_source,
       stats_type, teams, budget, bat_split,
       e->>'playerid' AS playerid, e->>'Team' AS team, e->>'PlayerName' AS player_name,
       e->>'POS' AS pos, TRY_CAST(e->>'ADP' AS DOUBLE) AS adp,
       TRY_CAST(e->>'Dollars' AS DOUBLE) AS dollars, TRY_CAST(e->>'Adjusted' AS DOUBLE) AS adjusted,
       TRY_CAST(e->>'Cost' AS DOUBLE) AS cost
FROM d
