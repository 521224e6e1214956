-- uses: log_candles
, w AS (
  SELECT log_partition, seq, isin, window_start,
         min(seq) OVER (PARTITION BY isin, window_start) AS first_seq,
         open IS NOT DISTINCT FROM lag(open) OVER o AND high IS NOT DISTINCT FROM lag(high) OVER o
         AND low IS NOT DISTINCT FROM lag(low) OVER o AND close IS NOT DISTINCT FROM lag(close) OVER o AS same
  FROM log_candles WINDOW o AS (PARTITION BY isin, window_start ORDER BY seq)
)
SELECT * FROM w WHERE seq <> first_seq
