SELECT league_id, projection_source, fangraphs_id, owner, pos, dollars
FROM ({batter_board}) WHERE owner IN ('Free Agent') AND pos IN ('OF', 'SS')
