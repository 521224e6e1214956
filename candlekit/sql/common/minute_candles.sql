minute_candles AS (
  SELECT isin, date_trunc('minute', ts) AS window_start, arg_max(price, seq) AS close
  FROM log_quotes GROUP BY isin, date_trunc('minute', ts)
)
