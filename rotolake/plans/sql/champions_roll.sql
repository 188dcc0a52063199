WITH t AS ({season_total_points}),
rivals AS (
    SELECT a.league_id, a.season, a.cbs_team_name, a.total_points, max(b.total_points) AS best_other
    FROM t a LEFT JOIN t b ON b.league_id = a.league_id AND b.season = a.season AND b.cbs_team_name <> a.cbs_team_name
    GROUP BY ALL
),
champions AS (SELECT * FROM rivals WHERE total_points >= coalesce(best_other, total_points))
SELECT c.league_id, c.season, c.cbs_team_name, f.owner_name, c.total_points,
       c.total_points - c.best_other AS margin,
       (SELECT count(*) FROM champions e WHERE e.league_id = c.league_id AND e.cbs_team_name = c.cbs_team_name
                                           AND e.season <= c.season) AS titles
FROM champions c LEFT JOIN ({first_team_listing}) f USING (league_id, season, cbs_team_name)
