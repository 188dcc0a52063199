WITH h AS ({historical_rosters_build}),
t AS (
    SELECT league_id, season,
           CASE WHEN count(salary) = count(*) THEN sum(salary) END AS total,
           CASE WHEN count(salary) = count(*) THEN
                sum(CASE WHEN coalesce(primary_position IN ('SP', 'RP'), false) THEN 0 ELSE salary END) END AS bat
    FROM h WHERE season BETWEEN 2019 AND 2023
    GROUP BY league_id, season
),
s AS (
    SELECT league_id, season, CAST(bat AS DOUBLE) / NULLIF(total, 0) AS batting_pct,
           CAST(total - bat AS DOUBLE) / NULLIF(total, 0) AS pitching_pct
    FROM t
)
SELECT * FROM s
UNION ALL
SELECT league_id, CAST(NULL AS INTEGER),
       CASE WHEN count(batting_pct) = count(*) THEN avg(batting_pct) END,
       CASE WHEN count(pitching_pct) = count(*) THEN avg(pitching_pct) END
FROM s GROUP BY league_id
