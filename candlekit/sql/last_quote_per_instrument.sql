-- uses: log_quotes
SELECT isin, arg_max(ts, seq) AS ts, max(seq) AS seq, arg_max(price, seq) AS price
FROM log_quotes GROUP BY isin
