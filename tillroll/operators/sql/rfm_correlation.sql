-- Pearson correlations of recency, frequency, monetary and total score (3 dp).
WITH rfm AS ({rfm_table}),
c AS (
  SELECT covar_samp(recency, frequency) / nullif(stddev_samp(recency) * stddev_samp(frequency), 0) AS rf,
         covar_samp(recency, monetary) / nullif(stddev_samp(recency) * stddev_samp(monetary), 0) AS rm,
         covar_samp(recency, rfm_score) / nullif(stddev_samp(recency) * stddev_samp(rfm_score), 0) AS rs,
         covar_samp(frequency, monetary) / nullif(stddev_samp(frequency) * stddev_samp(monetary), 0) AS fm,
         covar_samp(frequency, rfm_score) / nullif(stddev_samp(frequency) * stddev_samp(rfm_score), 0) AS fs,
         covar_samp(monetary, rfm_score) / nullif(stddev_samp(monetary) * stddev_samp(rfm_score), 0) AS ms
  FROM rfm
)
SELECT 'recency' AS x, 'frequency' AS y, round_even(rf * 1000, 0) / 1000 AS r FROM c
UNION ALL SELECT 'recency', 'monetary', round_even(rm * 1000, 0) / 1000 FROM c
UNION ALL SELECT 'recency', 'rfm_score', round_even(rs * 1000, 0) / 1000 FROM c
UNION ALL SELECT 'frequency', 'monetary', round_even(fm * 1000, 0) / 1000 FROM c
UNION ALL SELECT 'frequency', 'rfm_score', round_even(fs * 1000, 0) / 1000 FROM c
UNION ALL SELECT 'monetary', 'rfm_score', round_even(ms * 1000, 0) / 1000 FROM c
