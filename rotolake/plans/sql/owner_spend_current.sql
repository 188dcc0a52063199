WITH r AS ({reliever_reclassification})
SELECT league_id, cbs_team_name, CAST(sum(salary) AS BIGINT) AS spending_total,
       sum(CASE WHEN adjusted_position IN ('SP', 'RP') THEN 0 ELSE salary END) / NULLIF(sum(salary), 0) AS batting_pct,
       (sum(salary) - sum(CASE WHEN adjusted_position IN ('SP', 'RP') THEN 0 ELSE salary END)) / NULLIF(sum(salary), 0) AS pitching_pct,
       CAST(coalesce(sum(salary) FILTER (WHERE adjusted_position = 'RP'), 0) AS BIGINT) AS relief_spend
FROM r GROUP BY league_id, cbs_team_name
