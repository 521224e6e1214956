-- uses: log_quotes
SELECT isin, ts, seq, log_partition, price FROM log_quotes
