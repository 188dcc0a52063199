WITH d AS (SELECT *, count(*) AS copies FROM auction_results GROUP BY ALL)
SELECT league_id, season,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       CAST(count(*) - count(DISTINCT cbs_id) AS BIGINT) AS corrections,
       CAST(coalesce(sum(copies) FILTER (WHERE primary_position IS NULL), 0) AS BIGINT) AS null_position,
       CAST(coalesce(sum(copies) FILTER (WHERE salary IS NULL), 0) AS BIGINT) AS null_salary,
       CAST(coalesce(sum(copies) FILTER (WHERE draft_type <> trim(draft_type)
                                           OR cbs_team_name <> trim(cbs_team_name)
                                           OR draft_type <> 'Auction'), 0) AS BIGINT) AS odd_text
FROM d GROUP BY league_id, season
