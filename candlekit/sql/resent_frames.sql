WITH f AS (SELECT DISTINCT * FROM quote_frames WHERE ts IS NOT NULL),
g AS (SELECT *, min(seq) OVER (PARTITION BY payload, ts) AS first_seq, count(*) OVER (PARTITION BY payload, ts) AS copies FROM f)
SELECT seq, ts, first_seq, copies FROM g WHERE copies >= 2 AND seq <> first_seq
