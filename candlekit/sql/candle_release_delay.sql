-- uses: log_candles
, firsts AS (
  SELECT * FROM log_candles
  QUALIFY row_number() OVER (PARTITION BY isin, window_start ORDER BY seq, log_partition) = 1
),
delays AS (
  SELECT date_trunc('hour', window_end) AS hour,
         CAST(floor((epoch_us(ts) - epoch_us(window_end)) / 1000.0) AS BIGINT) AS delay
  FROM firsts
)
SELECT hour, count(*) AS candles, quantile_disc(delay, 0.5) AS median_ms,
       quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM delays GROUP BY hour
