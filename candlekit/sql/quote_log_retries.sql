WITH r AS (SELECT DISTINCT * FROM quote_log),
g AS (SELECT *, min(log_offset) OVER (PARTITION BY topic, log_partition, msg_key, payload, log_time) AS first_offset,
             count(*) OVER (PARTITION BY topic, log_partition, msg_key, payload, log_time) AS copies FROM r)
SELECT log_partition, log_offset, msg_key, first_offset, copies FROM g WHERE copies >= 2 AND log_offset <> first_offset
