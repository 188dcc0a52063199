SELECT mlb_id,
       'https://stats.example.org/player/' || fangraphs_id AS stats_url,
       'https://img.example.org/people/' || mlb_id || '/headshot.png' AS photo_url
FROM player_ids
