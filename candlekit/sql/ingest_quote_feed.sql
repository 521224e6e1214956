-- uses: frame_checks
SELECT isin, ts, seq, CAST(p_text AS DOUBLE) AS price FROM frame_checked WHERE reason IS NULL
