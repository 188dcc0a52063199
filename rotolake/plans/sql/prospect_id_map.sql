SELECT DISTINCT coalesce(playerid, minormasterid) AS player_key, mlbamid FROM prospects
