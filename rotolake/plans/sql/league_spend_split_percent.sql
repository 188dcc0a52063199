WITH s AS ({league_spend_split})
SELECT league_id, season,
       CAST(CAST(round_even(batting_pct * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS batting_pct_text,
       CAST(CAST(round_even(pitching_pct * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS pitching_pct_text
FROM s
