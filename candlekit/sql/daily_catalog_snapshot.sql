-- uses: instrument_checks
, days AS (SELECT unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY))::DATE AS day FROM events),
deciding AS (
  SELECT d.day, e.isin, arg_max(e.type, e.seq) AS type, arg_max(e.description, e.seq) AS description, arg_max(e.ts, e.seq) AS ts
  FROM days d JOIN events e ON CAST(e.ts AS DATE) <= d.day
  GROUP BY d.day, e.isin
)
SELECT day, isin, description, ts AS added_at FROM deciding WHERE type = 'ADD'
