-- uses: log_quotes
, q AS (SELECT isin, seq, price, epoch_us(ts) // 1000 AS t FROM log_quotes),
starts AS (SELECT isin, t - 60000 AS s FROM q UNION SELECT isin, t + 1 FROM q),
w AS (
  SELECT st.isin, st.s, arg_min(q.price, q.seq) AS open, max(q.price) AS high,
         min(q.price) AS low, arg_max(q.price, q.seq) AS close, count(*) AS n
  FROM starts st JOIN q ON q.isin = st.isin AND q.t BETWEEN st.s AND st.s + 60000
  GROUP BY st.isin, st.s
)
SELECT isin, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       make_timestamp(s * 1000) AS open_ts, make_timestamp((s + 60000) * 1000) AS close_ts,
       open, high, low, close, n
FROM w
WHERE s + 60000 <= (SELECT max(epoch_us(ts) // 1000) FROM log_quotes)
