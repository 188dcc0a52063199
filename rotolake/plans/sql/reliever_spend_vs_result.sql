WITH h AS ({historical_rosters_build}),
st AS ({standings_history_load}),
sp AS (
    SELECT league_id, season, cbs_team_name,
           CASE WHEN count(salary) = count(*) THEN CAST(sum(salary) AS BIGINT) END AS rp_spend,
           count(*) AS rp_count
    FROM h WHERE season BETWEEN 2022 AND 2023 AND primary_position = 'RP'
    GROUP BY ALL
)
SELECT sp.*, st.value AS solds_value, st.stat_rank AS solds_rank
FROM sp LEFT JOIN st ON st.league_id = sp.league_id AND st.season = sp.season
                    AND st.cbs_team_name = sp.cbs_team_name AND st.stat_type = 'S+HD'
