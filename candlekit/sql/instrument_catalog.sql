-- uses: instrument_checks
, latest AS (SELECT isin, arg_max(type, seq) AS type, arg_max(description, seq) AS description, arg_max(ts, seq) AS ts FROM events GROUP BY isin)
SELECT isin, description, ts AS added_at FROM latest WHERE type = 'ADD'
