-- uses: log_candles, stage2
, req AS (SELECT DISTINCT * FROM lookup_requests WHERE isin IS NOT NULL),
answered AS (
  SELECT DISTINCT r.request_id FROM req r JOIN stage2 s
    ON s.isin = r.isin AND s.window_start BETWEEN r.received_at - INTERVAL 30 MINUTE AND r.received_at
)
SELECT r.request_id, r.isin, r.received_at,
       CASE WHEN r.isin IN (SELECT isin FROM stage2) THEN 'no_recent_candles' ELSE 'unknown_instrument' END AS reason
FROM req r WHERE r.request_id NOT IN (SELECT request_id FROM answered)
