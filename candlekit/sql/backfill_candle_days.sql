-- uses: log_quotes, late_quotes_base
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
)
SELECT w.isin, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       make_timestamp(s * 1000) AS open_ts, make_timestamp((s + 60000) * 1000) AS close_ts,
       open, high, low, close, n
FROM w JOIN inst_final f ON f.isin = w.isin
WHERE s + 60000 <= epoch_us(f.final_ts) // 1000
