WITH teams AS (
    SELECT projection_source, fangraphs_id, team FROM bat_projections
    QUALIFY row_number() OVER (PARTITION BY projection_source, fangraphs_id ORDER BY pulled_at DESC) = 1
)
SELECT b.league_id, b.projection_source, b.fangraphs_id, b.player_name, b.owner, t.team, b.pos
FROM ({batter_board}) b JOIN teams t USING (projection_source, fangraphs_id)
WHERE coalesce(contains(lower(b.player_name), 'ar'), false)
   OR coalesce(contains(lower(b.owner), 'ar'), false)
   OR coalesce(contains(lower(t.team), 'ar'), false)
   OR coalesce(contains(lower(b.pos), 'ar'), false)
