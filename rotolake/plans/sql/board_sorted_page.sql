WITH p AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY league_id, projection_source
                                      ORDER BY dollars DESC NULLS LAST, fangraphs_id) AS INTEGER) AS page_position
    FROM ({batter_board})
)
SELECT league_id, projection_source, page_position, fangraphs_id, player_name, dollars
FROM p WHERE page_position BETWEEN 1 AND 25
