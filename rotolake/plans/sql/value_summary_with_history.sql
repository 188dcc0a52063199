WITH v AS (SELECT * FROM ({valuation_ingest}) WHERE teams = 12 AND budget = 270 AND bat_split = 60),
f AS (
    SELECT *, projection_source IS NOT NULL AND NOT ends_with(projection_source, ' YTD') AS fc FROM v
)
SELECT stats_type, playerid, min(player_name) AS player_name,
       count(*) FILTER (WHERE fc) AS dollars_n,
       avg(dollars) FILTER (WHERE fc) AS dollars_mean,
       stddev_samp(dollars) FILTER (WHERE fc) AS dollars_sd,
       min(dollars) FILTER (WHERE fc) AS dollars_min,
       max(dollars) FILTER (WHERE fc) AS dollars_max,
       max(dollars) FILTER (WHERE projection_source = '2019 YTD') AS x2019_ytd,
       max(dollars) FILTER (WHERE projection_source = '2020 YTD') AS x2020_ytd,
       max(dollars) FILTER (WHERE projection_source = '2021 YTD') AS x2021_ytd,
       max(dollars) FILTER (WHERE projection_source = '2022 YTD') AS x2022_ytd,
       max(dollars) FILTER (WHERE projection_source = '2023 YTD') AS x2023_ytd
FROM f GROUP BY stats_type, playerid
