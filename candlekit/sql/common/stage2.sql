c2 AS (SELECT *, epoch_us(window_end) // 1000 AS t FROM log_candles),
s2 AS (SELECT isin, t - 60000 AS s FROM c2 UNION SELECT isin, t + 1 FROM c2),
stage2 AS (
  SELECT s2.isin, make_timestamp(s2.s * 1000) AS window_start, make_timestamp((s2.s + 60000) * 1000) AS window_end,
         arg_max_null(c.window_start, c.seq) AS open_ts,
         arg_max(c.window_end, c.seq) FILTER (WHERE c.close IS NOT NULL) AS close_ts,
         arg_max(c.open, c.seq) AS open, arg_max(c.high, c.seq) AS high, arg_max(c.low, c.seq) AS low,
         arg_max_null(c.close, c.seq) AS close, count(*) AS n
  FROM s2 JOIN c2 c ON c.isin = s2.isin AND c.t BETWEEN s2.s AND s2.s + 60000
  GROUP BY s2.isin, s2.s
)
