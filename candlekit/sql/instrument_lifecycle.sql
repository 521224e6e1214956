-- uses: instrument_checks
, marked AS (
  SELECT *, type = 'ADD' AND coalesce(lag(type) OVER (PARTITION BY isin ORDER BY seq), 'DELETE') = 'DELETE' AS opens
  FROM events
),
periods AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY isin ORDER BY seq ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT isin,
       arg_min(ts, seq) FILTER (WHERE opens) AS listed_from,
       arg_min(ts, seq) FILTER (WHERE type = 'DELETE') AS listed_until,
       arg_max(description, seq) FILTER (WHERE type = 'ADD') AS description,
       count(*) FILTER (WHERE type = 'ADD') AS adds
FROM periods WHERE period > 0 GROUP BY isin, period
