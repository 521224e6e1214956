-- uses: log_quotes
SELECT isin, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 hour AS window_end,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, count(*) AS n
FROM log_quotes GROUP BY isin, date_trunc('hour', ts)
