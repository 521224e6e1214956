WITH times AS (SELECT DISTINCT ts FROM quote_frames WHERE ts IS NOT NULL),
gaps AS (SELECT ts AS silent_from, lead(ts) OVER (ORDER BY ts) AS silent_until FROM times)
SELECT silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS duration_ms,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lookup_requests) r WHERE r.received_at > silent_from AND r.received_at < silent_until) AS lookups
FROM gaps WHERE silent_until - silent_from > INTERVAL 5 SECOND
