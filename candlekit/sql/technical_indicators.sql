-- uses: log_quotes, minute_candles
, numbered AS (
  SELECT *, row_number() OVER w AS k, coalesce(close - lag(close) OVER w, 0) AS move
  FROM minute_candles WINDOW w AS (PARTITION BY isin ORDER BY window_start)
),
history AS (
  SELECT *, list(close) OVER w AS closes, list(greatest(move, 0)) OVER w AS gains, list(greatest(-move, 0)) OVER w AS losses
  FROM numbered WINDOW w AS (PARTITION BY isin ORDER BY k)
),
smoothed AS (
  SELECT *, list_reduce(closes, lambda e, c: e + (c - e) * 2 / 21) AS ema_20,
         CASE WHEN k >= 15 THEN list_reduce(list_prepend(list_avg(gains[2:15]), gains[16:]), lambda g, x: (13 * g + x) / 14) END AS gain,
         CASE WHEN k >= 15 THEN list_reduce(list_prepend(list_avg(losses[2:15]), losses[16:]), lambda l, x: (13 * l + x) / 14) END AS loss
  FROM history
)
SELECT isin, window_start, close, CASE WHEN k >= 20 THEN list_avg(closes[-20:]) END AS sma_20, ema_20,
       CASE WHEN gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14
FROM smoothed
