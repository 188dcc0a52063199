WITH g AS (
    SELECT league_id, stat_type, (max(value) - min(value)) / (count(*) - 1) AS gap
    FROM ({standings_history_load}) WHERE value IS NOT NULL
    GROUP BY league_id, season, stat_type HAVING count(*) > 1
)
SELECT league_id, stat_type, count(*) AS seasons, avg(gap) AS point_gap FROM g GROUP BY ALL
