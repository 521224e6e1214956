-- uses: log_quotes, late_quotes_base
, counted AS (
  SELECT DISTINCT q.log_partition, q.seq
  FROM lqt q JOIN late_starts ls ON ls.isin = q.isin AND ls.s BETWEEN q.st - 60000 AND q.t
  WHERE q.st > q.t
),
late AS (
  SELECT q.log_partition, q.st - q.t AS lateness_ms, c.seq IS NOT NULL AS counted
  FROM lqt q LEFT JOIN counted c ON c.log_partition = q.log_partition AND c.seq = q.seq
  WHERE q.st > q.t
),
per_late AS (
  SELECT log_partition, count(*) AS late, count(*) FILTER (WHERE NOT counted) AS uncounted,
         max(lateness_ms) AS max_lateness_ms
  FROM late GROUP BY log_partition
)
SELECT p.log_partition, p.quotes, coalesce(l.late, 0) AS late, coalesce(l.uncounted, 0) AS uncounted,
       coalesce(l.max_lateness_ms, 0) AS max_lateness_ms, p.stream_time
FROM (SELECT log_partition, count(*) AS quotes, max(ts) AS stream_time FROM log_quotes GROUP BY log_partition) p
LEFT JOIN per_late l USING (log_partition)
