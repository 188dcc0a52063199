WITH rosters_all AS (SELECT * FROM ({historical_rosters_build})),
kept AS (SELECT * FROM rosters_all WHERE draft_type = 'Keeper'),
first_seen AS (
    SELECT league_id, season, cbs_id, min(recorded_at) AS bought_at FROM auction_results GROUP BY ALL
),
picks AS (
    SELECT r.league_id, r.season, r.cbs_id, f.bought_at, r.cbs_team_name, r.salary,
           row_number() OVER l AS pick,
           sum(coalesce(salary, 0)) OVER t AS team_bought, sum(coalesce(salary, 0)) OVER l AS league_bought
    FROM rosters_all r JOIN first_seen f USING (league_id, season, cbs_id)
    WHERE r.draft_type = 'Auction'
    WINDOW l AS (PARTITION BY r.league_id, r.season ORDER BY f.bought_at, r.cbs_id ROWS UNBOUNDED PRECEDING),
           t AS (PARTITION BY r.league_id, r.season, r.cbs_team_name ORDER BY f.bought_at, r.cbs_id
                 ROWS UNBOUNDED PRECEDING)
),
totals AS (
    SELECT p.*,
           p.team_bought + coalesce((SELECT sum(salary) FROM kept k WHERE k.league_id = p.league_id
               AND k.season = p.season AND k.cbs_team_name = p.cbs_team_name), 0) AS team_spent,
           p.league_bought + coalesce((SELECT sum(salary) FROM kept k WHERE k.league_id = p.league_id
               AND k.season = p.season), 0) AS league_spent
    FROM picks p
)
SELECT league_id, season, cbs_id, pick, bought_at, cbs_team_name, salary, team_spent::BIGINT AS team_spent,
       (270 - team_spent)::BIGINT AS team_left, league_spent::BIGINT AS league_spent
FROM totals
