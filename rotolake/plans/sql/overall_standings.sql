WITH bat AS ({batting_standings}),
pit AS ({pitching_standings}),
both_ AS (
    SELECT b.league_id, b.projection_source, b.cbs_team_name, b.bat_points, p.pitch_points,
           b.bat_points + p.pitch_points AS total_points
    FROM bat b
    LEFT JOIN pit p ON p.league_id = b.league_id
                   AND p.projection_source IS NOT DISTINCT FROM b.projection_source
                   AND p.cbs_team_name = b.cbs_team_name
    WHERE b.projection_source IS NULL OR b.projection_source <> 'THE BAT X'
)
SELECT league_id, projection_source, cbs_team_name, bat_points, pitch_points, total_points,
  CAST(CASE WHEN bat_points IS NULL THEN count(bat_points) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, bat_points IS NULL ORDER BY cbs_team_name)
       ELSE rank() OVER (g ORDER BY bat_points DESC) + (count(*) OVER (PARTITION BY league_id, projection_source, bat_points) - 1) / 2.0 END AS DOUBLE) AS bat_rank,
  CAST(CASE WHEN pitch_points IS NULL THEN count(pitch_points) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, pitch_points IS NULL ORDER BY cbs_team_name)
       ELSE rank() OVER (g ORDER BY pitch_points DESC) + (count(*) OVER (PARTITION BY league_id, projection_source, pitch_points) - 1) / 2.0 END AS DOUBLE) AS pitch_rank,
  CAST(CASE WHEN total_points IS NULL THEN count(total_points) OVER g + row_number() OVER (PARTITION BY league_id, projection_source, total_points IS NULL ORDER BY cbs_team_name)
       ELSE rank() OVER (g ORDER BY total_points DESC) + (count(*) OVER (PARTITION BY league_id, projection_source, total_points) - 1) / 2.0 END AS DOUBLE) AS rank
FROM both_
WINDOW g AS (PARTITION BY league_id, projection_source)
