-- Mean silhouette of the segments with squared Euclidean distance over all customers.
WITH feat AS ({cluster_features}),
rfm AS ({rfm_table}),
f AS (SELECT feat.*, rfm.segment FROM feat JOIN rfm USING (customer_id)),
d AS (
  SELECT a.customer_id, a.segment AS own, b.segment AS other,
         avg((a.z_recency - b.z_recency) ^ 2 + (a.z_frequency - b.z_frequency) ^ 2
             + (a.z_monetary - b.z_monetary) ^ 2) AS md
  FROM f a JOIN f b ON a.customer_id <> b.customer_id GROUP BY ALL
),
p AS (
  SELECT f.customer_id, max(md) FILTER (WHERE own = other) AS a, min(md) FILTER (WHERE own <> other) AS b
  FROM f LEFT JOIN d USING (customer_id) GROUP BY f.customer_id
),
sc AS (
  SELECT CASE WHEN a IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS v FROM p
)
SELECT (SELECT count(*) FROM f) AS customers,
       CASE WHEN (SELECT count(DISTINCT segment) FROM f) >= 2 THEN (SELECT avg(v) FROM sc) END AS silhouette
