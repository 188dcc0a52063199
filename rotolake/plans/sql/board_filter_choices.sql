WITH board AS (
    SELECT league_id, owner, pos, coalesce(owner IN ('Free Agent'), false) AS owner_ok,
           coalesce(pos IN ('OF', 'SS'), false) AS pos_ok
    FROM ({batter_board})
)
SELECT league_id, 'owner' AS control, owner AS choice, owner IN ('Free Agent') AS chosen,
       count(*) FILTER (WHERE pos_ok) AS players
FROM board WHERE owner IS NOT NULL GROUP BY league_id, owner
UNION ALL
SELECT league_id, 'position', pos, pos IN ('OF', 'SS'), count(*) FILTER (WHERE owner_ok)
FROM board WHERE pos IS NOT NULL GROUP BY league_id, pos
