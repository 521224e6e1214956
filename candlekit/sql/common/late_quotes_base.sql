lq AS (
  SELECT isin, seq, price, log_partition, ts, epoch_us(ts) // 1000 AS t,
         max(ts) OVER (PARTITION BY log_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ts
  FROM log_quotes
),
lqt AS (SELECT *, epoch_us(stream_ts) // 1000 AS st FROM lq),
late_starts AS (
  SELECT isin, t - 60000 AS s FROM lqt WHERE t >= st
  UNION
  SELECT isin, t + 1 FROM lqt WHERE t + 1 + 60000 >= st
)
