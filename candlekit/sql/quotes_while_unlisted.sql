-- uses: log_quotes, instrument_checks
, marked AS (
  SELECT *, type = 'ADD' AND coalesce(lag(type) OVER (PARTITION BY isin ORDER BY seq), 'DELETE') = 'DELETE' AS opens
  FROM events
),
periods AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY isin ORDER BY seq ROWS UNBOUNDED PRECEDING) AS period FROM marked),
life AS (
  SELECT isin, arg_min(ts, seq) FILTER (WHERE opens) AS listed_from,
         arg_min(ts, seq) FILTER (WHERE type = 'DELETE') AS listed_until
  FROM periods WHERE period > 0 GROUP BY isin, period
)
SELECT q.log_partition, q.seq, q.isin, q.ts, q.price FROM log_quotes q
WHERE NOT EXISTS (
  SELECT 1 FROM life l WHERE l.isin = q.isin AND l.listed_from <= q.ts AND (l.listed_until IS NULL OR q.ts < l.listed_until)
)
