-- uses: log_quotes, instrument_checks
, latest AS (SELECT isin, arg_max(type, seq) AS type FROM events GROUP BY isin)
SELECT isin, count(*) AS quotes, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_quotes WHERE isin NOT IN (SELECT isin FROM latest WHERE type = 'ADD')
GROUP BY isin
