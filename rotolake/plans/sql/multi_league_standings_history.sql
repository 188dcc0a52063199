WITH s AS ({standings_history_load}),
k AS (SELECT *, CASE WHEN stat_type IN ('ERA', 'WHIP') THEN -value ELSE value END AS score FROM s),
r AS (
    SELECT *,
      CAST(CASE WHEN score IS NULL THEN count(score) OVER (PARTITION BY league_id, season, stat_type)
                    + row_number() OVER (PARTITION BY league_id, season, stat_type, score IS NULL ORDER BY cbs_team_name)
           ELSE rank() OVER (PARTITION BY league_id, season, stat_type ORDER BY score NULLS LAST)
                + (count(*) OVER (PARTITION BY league_id, season, stat_type, score) - 1) / 2.0 END AS DOUBLE) AS points
    FROM k
)
SELECT league_id, season, cbs_team_name, stat_type, value, stat_rank, points, points <> stat_rank AS mismatch
FROM r
