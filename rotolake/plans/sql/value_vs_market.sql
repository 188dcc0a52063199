WITH v AS (SELECT * FROM ({valuation_ingest}) WHERE projection_source IS NOT NULL),
r AS (
    SELECT *,
      CAST(CASE WHEN dollars IS NULL THEN count(dollars) OVER (PARTITION BY request_id)
                    + row_number() OVER (PARTITION BY request_id, dollars IS NULL ORDER BY playerid)
           ELSE rank() OVER (PARTITION BY request_id ORDER BY dollars DESC NULLS LAST)
                + (count(*) OVER (PARTITION BY request_id, dollars) - 1) / 2.0 END AS DOUBLE) AS dollars_rank,
      CAST(CASE WHEN adp IS NULL THEN count(adp) OVER (PARTITION BY request_id)
                    + row_number() OVER (PARTITION BY request_id, adp IS NULL ORDER BY playerid)
           ELSE rank() OVER (PARTITION BY request_id ORDER BY adp NULLS LAST)
                + (count(*) OVER (PARTITION BY request_id, adp) - 1) / 2.0 END AS DOUBLE) AS adp_rank
    FROM v
)
SELECT request_id, projection_source, stats_type, playerid, player_name, dollars, adp,
       dollars_rank, adp_rank, adp_rank - dollars_rank AS diff
FROM r
