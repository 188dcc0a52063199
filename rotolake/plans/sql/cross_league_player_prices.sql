WITH h AS ({historical_rosters_build})
SELECT season, cbs_id, count(*) AS leagues, count(salary) AS priced, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM h WHERE draft_type = 'Auction'
GROUP BY season, cbs_id
