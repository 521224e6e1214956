-- uses: frame_checks, instrument_checks, log_quotes, log_candles
, qlog AS (
  SELECT CASE
      WHEN msg_key IS NULL THEN 'no_key'
      WHEN payload IS NULL THEN 'no_value'
      WHEN NOT coalesce(json_type(pj) = 'OBJECT', false) THEN 'malformed'
      WHEN p_type IS NULL OR p_type = 'NULL' THEN 'no_price'
      WHEN NOT (p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                OR (p_type = 'VARCHAR' AND (regexp_full_match(p_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                            OR p_text IN ('NaN', 'Infinity', '-Infinity')))) THEN 'bad_price'
      WHEN NOT isfinite(CAST(p_text AS DOUBLE)) THEN 'not_finite'
    END AS reason
  FROM (SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.price') END AS p_type,
               CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.price' END AS p_text
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM log_records))
),
allr AS (
  SELECT 'quote_frames' AS source, reason FROM frame_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'quote_log', reason FROM qlog WHERE reason IS NOT NULL
  UNION ALL SELECT 'candle_log', reason FROM cchecked WHERE reason IS NOT NULL
  UNION ALL SELECT 'instrument_frames', reason FROM ichecked WHERE reason IS NOT NULL
  UNION ALL SELECT 'lookup_requests', 'no_instrument' FROM (SELECT DISTINCT * FROM lookup_requests) WHERE isin IS NULL
)
SELECT source, reason, count(*) AS rejected FROM allr GROUP BY source, reason
