iframes AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM instrument_frames),
iparsed AS (
  SELECT seq, ts, payload,
    json_type(pj) = 'OBJECT' AS is_obj,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.type') END AS t_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.type' END AS type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data') END AS d_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data.isin') END AS i_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.data.isin' END AS isin,
    CASE WHEN json_type(pj) = 'OBJECT' THEN json_type(pj, '$.data.description') END AS s_type,
    CASE WHEN json_type(pj) = 'OBJECT' THEN pj ->> '$.data.description' END AS description
  FROM iframes
),
ichecked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(is_obj, false) THEN 'malformed'
      WHEN t_type IS NULL OR t_type = 'NULL' THEN 'no_type'
      WHEN t_type <> 'VARCHAR' OR type NOT IN ('ADD', 'DELETE') THEN 'bad_type'
      WHEN d_type IS DISTINCT FROM 'OBJECT' THEN 'no_data'
      WHEN i_type IS DISTINCT FROM 'VARCHAR' THEN 'no_instrument'
      WHEN s_type IS DISTINCT FROM 'VARCHAR' THEN 'no_description'
      WHEN ts IS NULL THEN 'no_time'
    END AS reason
  FROM iparsed
),
events AS (SELECT isin, ts, seq, type, description FROM ichecked WHERE reason IS NULL)
