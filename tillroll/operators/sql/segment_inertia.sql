-- Per segment: customers and the sum of squared distances to the segment's mean features.
WITH feat AS ({cluster_features}),
rfm AS ({rfm_table}),
f AS (SELECT feat.*, rfm.segment FROM feat JOIN rfm USING (customer_id)),
mu AS (SELECT segment, count(*) AS customers, avg(z_recency) AS a, avg(z_frequency) AS b, avg(z_monetary) AS c
       FROM f GROUP BY segment)
SELECT f.segment, mu.customers,
       sum((z_recency - a) * (z_recency - a) + (z_frequency - b) * (z_frequency - b)
           + (z_monetary - c) * (z_monetary - c)) AS inertia
FROM f JOIN mu USING (segment) GROUP BY f.segment, mu.customers
