-- Mean Euclidean silhouette of the segments on the 1,000 customers with the smallest MD5 of their id.
WITH feat AS ({cluster_features}),
rfm AS ({rfm_table}),
f AS (SELECT feat.*, rfm.segment FROM feat JOIN rfm USING (customer_id)),
s AS (SELECT * FROM f ORDER BY md5(customer_id), customer_id LIMIT 1000),
d AS (
  SELECT a.customer_id, a.segment AS own, b.segment AS other,
         avg(sqrt((a.z_recency - b.z_recency) ^ 2 + (a.z_frequency - b.z_frequency) ^ 2
                  + (a.z_monetary - b.z_monetary) ^ 2)) AS md
  FROM s a JOIN s b ON a.customer_id <> b.customer_id GROUP BY ALL
),
p AS (
  SELECT s.customer_id, max(md) FILTER (WHERE own = other) AS a, min(md) FILTER (WHERE own <> other) AS b
  FROM s LEFT JOIN d USING (customer_id) GROUP BY s.customer_id
),
sc AS (
  SELECT CASE WHEN a IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS v FROM p
)
SELECT (SELECT count(*) FROM s) AS sample_size, (SELECT count(DISTINCT segment) FROM s) AS segments,
       CASE WHEN (SELECT count(DISTINCT segment) FROM s) >= 2 THEN (SELECT avg(v) FROM sc) END AS silhouette
