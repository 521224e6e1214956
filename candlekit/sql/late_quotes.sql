-- uses: log_quotes, late_quotes_base
, counted AS (
  SELECT DISTINCT q.log_partition, q.seq
  FROM lqt q JOIN late_starts ls ON ls.isin = q.isin AND ls.s BETWEEN q.st - 60000 AND q.t
  WHERE q.st > q.t
)
SELECT q.log_partition, q.seq, q.isin, q.ts, q.stream_ts AS stream_time, q.st - q.t AS lateness_ms,
       c.seq IS NOT NULL AS counted
FROM lqt q LEFT JOIN counted c ON c.log_partition = q.log_partition AND c.seq = q.seq
WHERE q.st > q.t
