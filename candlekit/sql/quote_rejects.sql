-- uses: frame_checks
SELECT seq, ts, payload, reason FROM frame_checked WHERE reason IS NOT NULL
