-- Standardized ln(1 + x) of recency, frequency and monetary value (population deviation).
WITH rfm AS ({rfm_table}),
l AS (SELECT customer_id, segment, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM rfm),
s AS (SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf, avg(m) AS mm,
             stddev_pop(m) AS sm FROM l)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary
FROM l, s
