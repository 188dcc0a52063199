WITH s AS ({batting_standings}),
w AS (
    SELECT league_id, cbs_team_name,
       max(CASE WHEN projection_source = 'ATC' THEN CAST(bat_rank AS DOUBLE) END) AS atc,
       max(CASE WHEN projection_source = 'Depth Charts' THEN CAST(bat_rank AS DOUBLE) END) AS depth_charts,
       max(CASE WHEN projection_source = 'Steamer' THEN CAST(bat_rank AS DOUBLE) END) AS steamer,
       max(CASE WHEN projection_source = 'THE BAT' THEN CAST(bat_rank AS DOUBLE) END) AS the_bat,
       max(CASE WHEN projection_source = 'THE BAT X' THEN CAST(bat_rank AS DOUBLE) END) AS the_bat_x,
       max(CASE WHEN projection_source = 'ZiPS' THEN CAST(bat_rank AS DOUBLE) END) AS zips,
       max(CASE WHEN projection_source = 'ZiPS DC' THEN CAST(bat_rank AS DOUBLE) END) AS zips_dc
    FROM s WHERE projection_source IS NOT NULL
    GROUP BY league_id, cbs_team_name
)
SELECT *, round_even((atc + depth_charts + steamer + the_bat + the_bat_x + zips + zips_dc) / 7.0, 1) AS avg_rank FROM w
