-- uses: log_candles, stage2
SELECT * FROM stage2
WHERE window_start BETWEEN (SELECT max(window_start) FROM stage2) - INTERVAL 30 MINUTE AND (SELECT max(window_start) FROM stage2)
