-- uses: log_quotes
, m AS (
  SELECT isin, date_trunc('minute', ts) AS window_start,
         arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, seq) AS close, count(*) AS n
  FROM log_quotes GROUP BY isin, date_trunc('minute', ts)
),
firsts AS (SELECT isin, min(window_start) AS first_start FROM m GROUP BY isin),
grid AS (
  SELECT f.isin, unnest(generate_series(f.first_start, (SELECT max(window_start) FROM m), INTERVAL 1 MINUTE)) AS window_start
  FROM firsts f
)
SELECT g.isin, g.window_start, g.window_start + INTERVAL 1 MINUTE AS window_end,
       m.open, m.high, m.low, m.close,
       CASE WHEN m.window_start = g.window_start THEN m.n ELSE 0 END AS n,
       m.window_start <> g.window_start AS filled
FROM grid g ASOF JOIN m ON g.isin = m.isin AND g.window_start >= m.window_start
