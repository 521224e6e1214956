-- uses: log_quotes, instrument_checks
, candles AS (
  SELECT isin, CAST(ts AS DATE) AS day, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, seq) AS close, count(*) AS n
  FROM log_quotes GROUP BY isin, CAST(ts AS DATE)
),
deciding AS (
  SELECT d.day, e.isin, arg_max(e.type, e.seq) AS type, arg_max(e.description, e.seq) AS description
  FROM (SELECT DISTINCT day FROM candles) d JOIN events e ON CAST(e.ts AS DATE) <= d.day
  GROUP BY d.day, e.isin
),
report AS (
  SELECT d.day, d.isin, d.description, c.open, c.high, c.low, c.close, coalesce(c.n, 0) AS n,
         (SELECT arg_max(p.close, p.day) FROM candles p WHERE p.isin = d.isin AND p.day < d.day) AS previous_close
  FROM deciding d LEFT JOIN candles c ON c.isin = d.isin AND c.day = d.day
  WHERE d.type = 'ADD'
)
SELECT *, CASE WHEN previous_close <> 0 THEN close / previous_close - 1 END AS change FROM report
