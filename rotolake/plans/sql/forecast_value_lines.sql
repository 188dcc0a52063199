WITH vals AS (SELECT * FROM ({valuation_ingest}) WHERE projection_source IS NOT NULL),
responses AS (SELECT DISTINCT request_id, projection_source, stats_type FROM vals),
lines AS (
    SELECT r.request_id, f.*, v.adp, v.dollars
    FROM responses r JOIN ({forecast_ingest}) f USING (projection_source, stats_type)
    LEFT JOIN vals v ON v.request_id = r.request_id AND v.playerid = f.fangraphs_id
),
ranked AS (
    SELECT *,
        CASE WHEN dollars IS NULL THEN row_number() OVER (PARTITION BY request_id ORDER BY dollars DESC NULLS LAST, fangraphs_id)
             ELSE rank() OVER (PARTITION BY request_id ORDER BY dollars DESC NULLS LAST)
                  + (count(*) OVER (PARTITION BY request_id, dollars) - 1) / 2.0 END::DOUBLE AS dollars_rank,
        CASE WHEN adp IS NULL THEN row_number() OVER (PARTITION BY request_id ORDER BY adp NULLS LAST, fangraphs_id)
             ELSE rank() OVER (PARTITION BY request_id ORDER BY adp NULLS LAST)
                  + (count(*) OVER (PARTITION BY request_id, adp) - 1) / 2.0 END::DOUBLE AS adp_rank
    FROM lines
)
SELECT request_id, projection_source, stats_type, fangraphs_id, player_name, team, adp, dollars,
       CASE WHEN stats_type = 'bat' THEN G END AS G, PA, AB, R, HR, RBI, SB, OBP,
       IP, W, SO, SV + HLD AS SOLDS, ERA, WHIP, dollars_rank, adp_rank, adp_rank - dollars_rank AS diff
FROM ranked
