WITH s AS ({standings_history_load}),
t AS (
    SELECT league_id, season, cbs_team_name, sum(stat_rank) AS total_points, count(*) AS categories
    FROM s GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY total_points DESC)
               + (count(*) OVER (PARTITION BY league_id, season, total_points) - 1) / 2.0 AS DOUBLE) AS place
FROM t
