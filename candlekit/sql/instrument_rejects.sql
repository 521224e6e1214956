-- uses: instrument_checks
SELECT seq, ts, payload, reason FROM ichecked WHERE reason IS NOT NULL
