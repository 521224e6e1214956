crecords AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM candle_log),
cparsed AS (
  SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_obj FROM crecords
),
cfields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(pj, '$.openTimestamp') END AS ot_type,
    CASE WHEN is_obj THEN json_type(pj, '$.closeTimestamp') END AS ct_type,
    CASE WHEN is_obj THEN pj ->> '$.openTimestamp' END AS ot_text,
    CASE WHEN is_obj THEN pj ->> '$.closeTimestamp' END AS ct_text,
    CASE WHEN is_obj THEN json_type(pj, '$.openPrice') END AS o_type,
    CASE WHEN is_obj THEN json_type(pj, '$.highPrice') END AS h_type,
    CASE WHEN is_obj THEN json_type(pj, '$.lowPrice') END AS l_type,
    CASE WHEN is_obj THEN json_type(pj, '$.closingPrice') END AS c_type,
    CASE WHEN is_obj THEN pj ->> '$.openPrice' END AS o_text,
    CASE WHEN is_obj THEN pj ->> '$.highPrice' END AS h_text,
    CASE WHEN is_obj THEN pj ->> '$.lowPrice' END AS l_text,
    CASE WHEN is_obj THEN pj ->> '$.closingPrice' END AS c_text
  FROM cparsed
),
cchecked AS (
  SELECT *,
    CASE
      WHEN msg_key IS NULL THEN 'no_key'
      WHEN payload IS NULL THEN 'no_value'
      WHEN NOT is_obj THEN 'malformed'
      WHEN ot_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR ot_type IS NULL
        OR ct_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR ct_type IS NULL THEN 'no_window'
      WHEN NOT (o_type IS NULL OR o_type = 'NULL' OR o_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (o_type = 'VARCHAR' AND (regexp_full_match(o_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR o_text IN ('NaN', 'Infinity', '-Infinity')))) OR NOT (h_type IS NULL OR h_type = 'NULL' OR h_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (h_type = 'VARCHAR' AND (regexp_full_match(h_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR h_text IN ('NaN', 'Infinity', '-Infinity')))) OR NOT (l_type IS NULL OR l_type = 'NULL' OR l_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (l_type = 'VARCHAR' AND (regexp_full_match(l_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR l_text IN ('NaN', 'Infinity', '-Infinity')))) OR NOT (c_type IS NULL OR c_type = 'NULL' OR c_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (c_type = 'VARCHAR' AND (regexp_full_match(c_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR c_text IN ('NaN', 'Infinity', '-Infinity')))) THEN 'bad_price'
      WHEN (o_type IS NOT NULL AND o_type <> 'NULL' AND NOT isfinite(TRY_CAST(o_text AS DOUBLE))) OR (h_type IS NOT NULL AND h_type <> 'NULL' AND NOT isfinite(TRY_CAST(h_text AS DOUBLE))) OR (l_type IS NOT NULL AND l_type <> 'NULL' AND NOT isfinite(TRY_CAST(l_text AS DOUBLE))) OR (c_type IS NOT NULL AND c_type <> 'NULL' AND NOT isfinite(TRY_CAST(c_text AS DOUBLE))) THEN 'not_finite'
    END AS reason
  FROM cfields
),
log_candles AS (
  SELECT msg_key AS isin,
    make_timestamp(CAST(floor(CAST(ot_text AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) AS window_start,
    make_timestamp(CAST(floor(CAST(ct_text AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) AS window_end,
    CASE WHEN o_type <> 'NULL' THEN CAST(o_text AS DOUBLE) END AS open,
    CASE WHEN h_type <> 'NULL' THEN CAST(h_text AS DOUBLE) END AS high,
    CASE WHEN l_type <> 'NULL' THEN CAST(l_text AS DOUBLE) END AS low,
    CASE WHEN c_type <> 'NULL' THEN CAST(c_text AS DOUBLE) END AS close,
    log_time AS ts, log_offset AS seq, log_partition
  FROM cchecked WHERE reason IS NULL
)
