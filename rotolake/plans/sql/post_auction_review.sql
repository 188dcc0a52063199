WITH split AS ({owner_spend_current}),
vals AS (
    SELECT playerid AS fangraphs_id, max(dollars) AS dollars, min(player_name) AS player_name
    FROM ({valuation_ingest})
    WHERE teams = 12 AND budget = 270 AND bat_split = 60 AND projection_source IS NOT NULL
    GROUP BY playerid
),
owned AS (
    SELECT r.league_id, r.cbs_team_name, r.cbs_id, r.salary, p.fangraphs_id
    FROM rosters r JOIN player_ids p ON p.cbs_id = r.cbs_id
    WHERE p.fangraphs_id IS NOT NULL
),
priced AS (
    SELECT o.league_id, o.cbs_team_name, o.cbs_id, v.player_name, v.dollars - o.salary AS surplus
    FROM owned o JOIN vals v ON v.fangraphs_id = o.fangraphs_id
    WHERE v.dollars - o.salary > 0
),
best AS (
    SELECT league_id, cbs_team_name, count(DISTINCT cbs_id) AS n_bargains,
           arg_max(player_name, (surplus, player_name)) AS top_bargain, max(surplus) AS top_surplus
    FROM priced GROUP BY league_id, cbs_team_name
)
SELECT s.league_id, s.cbs_team_name, s.spending_total, s.batting_pct, s.pitching_pct, s.relief_spend,
       coalesce(b.n_bargains, 0) AS n_bargains, b.top_bargain, b.top_surplus
FROM split s LEFT JOIN best b ON b.league_id = s.league_id AND b.cbs_team_name = s.cbs_team_name
