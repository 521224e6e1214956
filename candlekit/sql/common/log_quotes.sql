log_records AS (SELECT DISTINCT * FROM quote_log),
log_parsed AS (
  SELECT *,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.price') END AS p_type,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload ->> '$.price' END AS p_text
  FROM log_records
  WHERE msg_key IS NOT NULL AND payload IS NOT NULL
),
log_quotes AS (
  SELECT msg_key AS isin, log_time AS ts, log_offset AS seq, log_partition,
         CAST(p_text AS DOUBLE) AS price
  FROM log_parsed
  WHERE (p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         OR (p_type = 'VARCHAR' AND regexp_full_match(p_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
    AND isfinite(CAST(p_text AS DOUBLE))
)
