-- uses: log_quotes, minute_candles
, priced AS (
  SELECT *, close / first_value(close) OVER (PARTITION BY isin ORDER BY window_start) AS relative
  FROM minute_candles WHERE close > 0
),
minutes AS (SELECT window_start, lag(window_start) OVER (ORDER BY window_start) AS earlier, count(*) AS traded FROM priced GROUP BY window_start),
firsts AS (SELECT isin, min(window_start) AS started FROM priced GROUP BY isin),
grid AS (SELECT m.*, f.isin, f.started FROM minutes m JOIN firsts f ON f.started <= m.window_start),
prices AS (SELECT g.*, p.relative FROM grid g ASOF JOIN priced p ON g.isin = p.isin AND g.window_start >= p.window_start),
steps AS (
  SELECT n.window_start, any_value(n.traded) AS traded, count(*) AS instruments,
         sum(n.relative) FILTER (n.started <= n.earlier) / sum(b.relative) AS growth
  FROM prices n LEFT JOIN prices b ON b.isin = n.isin AND b.window_start = n.earlier
  GROUP BY n.window_start
)
SELECT window_start, 100 * exp(sum(ln(coalesce(growth, 1))) OVER (ORDER BY window_start)) AS level, instruments, traded FROM steps
