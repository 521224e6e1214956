-- uses: log_candles, stage2
SELECT * FROM stage2
