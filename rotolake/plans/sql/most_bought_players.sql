WITH h AS ({historical_rosters_build})
SELECT cbs_id, count(*) AS count
FROM h WHERE draft_type = 'Auction'
GROUP BY cbs_id
ORDER BY count DESC, cbs_id
LIMIT 100
