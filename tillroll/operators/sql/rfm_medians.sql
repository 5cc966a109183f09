-- Median recency, frequency and log monetary value.
WITH rfm AS ({rfm_table}),
long AS (
  SELECT 'recency' AS metric, 1 AS o, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', 2, CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'log_monetary', 3, ln(1 + monetary) FROM rfm
)
SELECT metric, quantile_cont(v, 0.5) AS median FROM long GROUP BY metric, o ORDER BY o
