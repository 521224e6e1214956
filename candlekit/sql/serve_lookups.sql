-- uses: log_candles, stage2
, req AS (SELECT DISTINCT * FROM lookup_requests WHERE isin IS NOT NULL)
SELECT r.request_id, r.isin, s.window_start, s.window_end, s.open_ts, s.close_ts, s.open, s.high, s.low, s.close
FROM req r JOIN stage2 s ON s.isin = r.isin AND s.window_start BETWEEN r.received_at - INTERVAL 30 MINUTE AND r.received_at
