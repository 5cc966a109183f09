-- Forty equal-width bins per series, empty bins included.
WITH rfm AS ({rfm_table}),
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'log_monetary', ln(1 + monetary) FROM rfm
),
rng AS (
  SELECT metric, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long GROUP BY metric
),
w AS (SELECT metric, lo, hi, (hi - lo) / 40.0 AS w FROM rng),
binned AS (
  SELECT l.metric, least(40, CAST(floor((l.v - w.lo) / w.w) AS INTEGER) + 1) AS bin
  FROM long l JOIN w USING (metric)
),
counts AS (SELECT metric, bin, count(*) AS customers FROM binned GROUP BY ALL),
grid AS (SELECT metric, lo, w, CAST(b AS INTEGER) AS bin FROM w, range(1, 41) t(b))
SELECT g.metric, g.bin, g.lo + (g.bin - 1) * g.w AS low, g.lo + g.bin * g.w AS high,
       coalesce(c.customers, 0) AS customers
FROM grid g LEFT JOIN counts c ON g.metric = c.metric AND g.bin = c.bin
ORDER BY g.metric, g.bin
