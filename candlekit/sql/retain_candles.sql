-- uses: log_candles, stage2
, pst AS (SELECT log_partition, max(window_end) AS st FROM log_candles GROUP BY log_partition),
ist AS (SELECT c.isin, max(p.st) AS st FROM (SELECT DISTINCT isin, log_partition FROM log_candles) c JOIN pst p USING (log_partition) GROUP BY c.isin)
SELECT s.* FROM stage2 s JOIN ist USING (isin) WHERE s.window_start > ist.st - INTERVAL 30 MINUTE
