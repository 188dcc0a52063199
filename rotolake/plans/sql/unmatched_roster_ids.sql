WITH seen AS (
    SELECT cbs_id, 1 AS r, 0 AS a, name AS nm FROM rosters
    UNION ALL
    SELECT cbs_id, 0, 1, cbs_player_name FROM auction_results
)
SELECT cbs_id, CAST(sum(r) AS BIGINT) AS roster_rows, CAST(sum(a) AS BIGINT) AS auction_rows,
       min(nm) AS any_name
FROM seen
WHERE cbs_id NOT IN (SELECT cbs_id FROM player_ids WHERE cbs_id IS NOT NULL)
GROUP BY cbs_id
