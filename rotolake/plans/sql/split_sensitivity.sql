WITH v AS (SELECT * FROM ({valuation_ingest}) WHERE stats_type = 'bat' AND teams = 12 AND budget = 270),
j AS (
    SELECT a.projection_source, a.playerid, a.player_name, a.dollars AS dollars_61, b.dollars AS dollars_64
    FROM v a JOIN v b ON a.projection_source = b.projection_source AND a.playerid = b.playerid
    WHERE a.bat_split = 61 AND b.bat_split = 64
),
r AS (
    SELECT *,
      CAST(CASE WHEN dollars_61 IS NULL THEN count(dollars_61) OVER ()
                    + row_number() OVER (PARTITION BY dollars_61 IS NULL ORDER BY projection_source, playerid)
           ELSE rank() OVER (ORDER BY dollars_61 DESC NULLS LAST)
                + (count(*) OVER (PARTITION BY dollars_61) - 1) / 2.0 END AS DOUBLE) AS value_rank
    FROM j
)
SELECT projection_source, playerid, player_name, dollars_61, dollars_64,
       dollars_64 - dollars_61 AS change, value_rank
FROM r WHERE value_rank IN (1, 25, 50, 100)
