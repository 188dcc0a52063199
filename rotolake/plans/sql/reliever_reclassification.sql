WITH cur AS (
    SELECT * FROM pit_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
),
relievers AS (SELECT DISTINCT fangraphs_id FROM cur WHERE projection_source = 'THE BAT' AND GS < 5),
ids AS (SELECT cbs_id, min(fangraphs_id) AS fangraphs_id FROM player_ids WHERE cbs_id IS NOT NULL GROUP BY cbs_id),
r AS (
    SELECT r.league_id, r.cbs_team_name, r.cbs_id, r.position, i.fangraphs_id, r.salary
    FROM rosters r LEFT JOIN ids i ON i.cbs_id = r.cbs_id
)
SELECT league_id, cbs_team_name, cbs_id, position, fangraphs_id,
       CASE WHEN position = 'RP' THEN
                CASE WHEN fangraphs_id IN (SELECT fangraphs_id FROM relievers) THEN 'RP' ELSE 'SP' END
            ELSE position END AS adjusted_position,
       salary
FROM r
