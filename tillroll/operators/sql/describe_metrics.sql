-- Count, mean, sample std, min, quartiles and max of R, F and M (2 dp).
WITH rfm AS ({rfm_table}),
long AS (
  SELECT 'recency' AS metric, 1 AS o, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', 2, CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', 3, monetary FROM rfm
)
SELECT metric, count(v) AS count,
       round_even(avg(v) * 100, 0) / 100 AS mean, round_even(stddev_samp(v) * 100, 0) / 100 AS std,
       round_even(min(v) * 100, 0) / 100 AS min,
       round_even(quantile_cont(v, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(v, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(v, 0.75) * 100, 0) / 100 AS p75,
       round_even(max(v) * 100, 0) / 100 AS max
FROM long GROUP BY metric, o ORDER BY o
