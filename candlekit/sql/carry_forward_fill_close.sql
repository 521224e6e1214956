-- uses: log_candles
SELECT isin, window_start, arg_max(window_end, seq) AS window_end, window_start AS open_ts,
       arg_max(window_end, seq) FILTER (WHERE close IS NOT NULL) AS close_ts,
       arg_max(open, seq) AS open, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
       arg_max(close, seq) AS close, count(*) AS n
FROM log_candles GROUP BY isin, window_start
