WITH spent AS (
    SELECT league_id, season, trim(cbs_team_name) AS team, count(*) = count(salary) AS known, sum(salary) AS spent,
           max(salary) AS top_salary,
           coalesce(sum(salary) FILTER (draft_type = 'Keeper'), 0) AS keeper,
           coalesce(sum(salary) FILTER (primary_position IS NULL OR primary_position NOT IN ('SP', 'RP')), 0) AS batting,
           coalesce(sum(salary) FILTER (primary_position = 'RP'), 0) AS relief
    FROM ({historical_rosters_build}) GROUP BY ALL
)
SELECT t.league_id, t.season, t.cbs_team_name, t.total_points, t.place,
       t.total_points = max(t.total_points) OVER (PARTITION BY t.league_id, t.season) AS champion,
       s.spent::BIGINT AS spent, s.top_salary, s.keeper / nullif(s.spent, 0) AS keeper_pct,
       s.batting / nullif(s.spent, 0) AS batting_pct, s.relief / nullif(s.spent, 0) AS relief_pct
FROM ({season_total_points}) t
LEFT JOIN spent s ON s.known AND s.league_id = t.league_id AND s.season = t.season AND s.team = trim(t.cbs_team_name)
