-- uses: log_quotes, late_quotes_base, log_candles
, w AS (
  SELECT ls.isin, ls.s, arg_min(q.price, q.seq) AS open, max(q.price) AS high,
         min(q.price) AS low, arg_max(q.price, q.seq) AS close, count(*) AS n
  FROM late_starts ls JOIN lqt q
    ON q.isin = ls.isin AND q.t BETWEEN ls.s AND ls.s + 60000 AND ls.s + 60000 >= q.st
  GROUP BY ls.isin, ls.s
),
part_final AS (SELECT log_partition, max(ts) AS final_ts FROM log_quotes GROUP BY log_partition),
inst_final AS (
  SELECT q.isin, max(p.final_ts) AS final_ts
  FROM (SELECT DISTINCT isin, log_partition FROM log_quotes) q JOIN part_final p USING (log_partition)
  GROUP BY q.isin
),
expected AS (
  SELECT w.isin, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
         make_timestamp(s * 1000) AS open_ts, make_timestamp((s + 60000) * 1000) AS close_ts,
         open, high, low, close, n
  FROM w JOIN inst_final f ON f.isin = w.isin
  WHERE s + 60000 <= epoch_us(f.final_ts) // 1000
),
logged AS (
  SELECT *, count(*) OVER (PARTITION BY isin, window_start) AS records FROM log_candles
  QUALIFY row_number() OVER (PARTITION BY isin, window_start ORDER BY seq DESC, log_partition DESC) = 1
)
SELECT coalesce(e.isin, l.isin) AS isin, coalesce(e.window_start, l.window_start) AS window_start,
       CASE WHEN l.isin IS NULL THEN 'missing' WHEN e.isin IS NULL THEN 'unexpected' ELSE 'different' END AS status,
       e.open AS expected_open, e.high AS expected_high, e.low AS expected_low, e.close AS expected_close,
       l.open AS logged_open, l.high AS logged_high, l.low AS logged_low, l.close AS logged_close,
       coalesce(l.records, 0) AS records
FROM expected e FULL JOIN logged l ON e.isin = l.isin AND e.window_start = l.window_start
WHERE e.isin IS NULL OR l.isin IS NULL OR e.window_end IS DISTINCT FROM l.window_end
   OR e.open IS DISTINCT FROM l.open OR e.high IS DISTINCT FROM l.high
   OR e.low IS DISTINCT FROM l.low OR e.close IS DISTINCT FROM l.close
