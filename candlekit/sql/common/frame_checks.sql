frames AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM quote_frames),
frame_parsed AS (
  SELECT seq, ts, payload,
    json_type(pj) = 'OBJECT' AS is_obj,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data') END AS d_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data.isin') END AS i_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data.price') END AS p_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.data.price' END AS p_text,
    CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.data.isin' END AS isin
  FROM frames
),
frame_checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(is_obj, false) THEN 'malformed'
      WHEN d_type IS DISTINCT FROM 'OBJECT' THEN 'no_data'
      WHEN i_type IS DISTINCT FROM 'VARCHAR' THEN 'no_instrument'
      WHEN p_type IS NULL OR p_type = 'NULL' THEN 'no_price'
      WHEN NOT (p_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                OR (p_type = 'VARCHAR' AND (regexp_full_match(p_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                            OR p_text IN ('NaN', 'Infinity', '-Infinity')))) THEN 'bad_price'
      WHEN NOT isfinite(CAST(p_text AS DOUBLE)) THEN 'not_finite'
      WHEN ts IS NULL THEN 'no_time'
    END AS reason
  FROM frame_parsed
)
