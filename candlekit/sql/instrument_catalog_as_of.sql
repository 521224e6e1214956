-- uses: instrument_checks
, bound AS (SELECT CAST(CAST(min(ts) AS DATE) + 1 AS TIMESTAMPTZ) - INTERVAL 1 MICROSECOND AS t FROM events),
latest AS (
  SELECT isin, arg_max(type, seq) AS type, arg_max(description, seq) AS description, arg_max(ts, seq) AS ts
  FROM events WHERE ts <= (SELECT t FROM bound) GROUP BY isin
)
SELECT isin, description, ts AS added_at FROM latest WHERE type = 'ADD'
