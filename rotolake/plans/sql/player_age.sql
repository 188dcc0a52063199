SELECT mlb_id, birthdate,
       CAST(floor((CAST(strftime(DATE '2024-03-26', '%Y%m%d') AS INTEGER)
                   - CAST(strftime(birthdate, '%Y%m%d') AS INTEGER)) / 10000) AS INTEGER) AS age
FROM player_ids
