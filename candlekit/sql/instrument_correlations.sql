-- uses: log_quotes
, hours AS (
  SELECT isin, date_trunc('hour', ts) AS hour, arg_max(price, seq) AS close FROM log_quotes GROUP BY isin, date_trunc('hour', ts)
),
returns AS (
  SELECT h.isin, h.hour, ln(h.close / e.close) AS move
  FROM hours h JOIN hours e ON e.isin = h.isin AND e.hour = h.hour - INTERVAL 1 HOUR AND e.close > 0
  WHERE h.close > 0
)
SELECT a.isin AS isin_a, b.isin AS isin_b, count(*) AS hours,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.isin < b.isin
GROUP BY a.isin, b.isin HAVING count(*) >= 20
