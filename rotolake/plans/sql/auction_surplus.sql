WITH v AS (
    SELECT * FROM ({valuation_ingest})
    WHERE teams = 12 AND budget = 270 AND bat_split = 60 AND projection_source IS NOT NULL
),
h AS (SELECT * FROM ({historical_rosters_build}) WHERE season = 2024 AND draft_type = 'Auction'),
j AS (
    SELECT h.league_id, v.request_id, v.projection_source, v.stats_type, h.cbs_id, h.cbs_team_name,
           v.player_name, h.salary, v.dollars, v.dollars - h.salary AS diff
    FROM v JOIN player_ids p ON p.fangraphs_id = v.playerid
           JOIN h ON h.cbs_id = p.cbs_id
    WHERE v.dollars > 0
)
SELECT *,
  CAST(CASE WHEN diff IS NULL THEN count(diff) OVER (PARTITION BY league_id, request_id)
                + row_number() OVER (PARTITION BY league_id, request_id, diff IS NULL ORDER BY cbs_id)
       ELSE rank() OVER (PARTITION BY league_id, request_id ORDER BY diff DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY league_id, request_id, diff) - 1) / 2.0 END AS DOUBLE) AS surplus_rank
FROM j
