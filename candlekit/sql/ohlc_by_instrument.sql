-- uses: log_quotes
SELECT isin, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_quotes GROUP BY isin
