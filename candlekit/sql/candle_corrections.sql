-- uses: log_quotes
, steps AS (
  SELECT *, coalesce(price <> lag(price) OVER w, true) AS changed
  FROM log_quotes WINDOW w AS (PARTITION BY isin ORDER BY seq, log_partition)
),
numbered AS (SELECT *, count_if(changed) OVER (PARTITION BY isin ORDER BY seq, log_partition) AS run FROM steps),
runs AS (
  SELECT isin, run, price AS q, lag(price) OVER w AS p, lead(price) OVER w AS r
  FROM (SELECT DISTINCT isin, run, price FROM numbered) WINDOW w AS (PARTITION BY isin ORDER BY run)
),
misprints AS (
  SELECT isin, run FROM runs
  WHERE p IS NOT NULL AND r IS NOT NULL AND ((q > p AND q > r) OR (q < p AND q < r))
    AND abs(q - p) > 0.2 * abs(p) AND abs(q - r) > 0.2 * abs(r)
),
marked AS (SELECT n.*, m.run IS NOT NULL AS misprint FROM numbered n LEFT JOIN misprints m USING (isin, run))
SELECT isin, date_trunc('minute', ts) AS window_start,
       arg_min(price, seq) FILTER (NOT misprint) AS open, max(price) FILTER (NOT misprint) AS high,
       min(price) FILTER (NOT misprint) AS low, arg_max(price, seq) FILTER (NOT misprint) AS close,
       count(*) FILTER (NOT misprint) AS n, count(*) FILTER (misprint) AS misprints,
       max(price) AS recorded_high, min(price) AS recorded_low
FROM marked GROUP BY isin, date_trunc('minute', ts) HAVING count(*) FILTER (misprint) > 0
