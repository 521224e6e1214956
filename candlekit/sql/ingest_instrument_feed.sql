-- uses: instrument_checks
SELECT isin, ts, seq, type, description FROM events
