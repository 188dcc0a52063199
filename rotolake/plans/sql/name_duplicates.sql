SELECT strip_accents(name) AS folded_name, count(*) AS n
FROM player_ids WHERE season >= 2022
GROUP BY 1 HAVING count(*) > 1
