-- Lines removed per rule, each charged to the first rule it fails.
WITH eligible AS (
  SELECT unit_price FROM order_lines
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND quantity > 0 AND unit_price > 0 AND lower(CAST(unit_price AS VARCHAR)) <> 'nan'
), bounds AS (
  SELECT quantile_cont(unit_price, 0.01) AS low, quantile_cont(unit_price, 0.99) AS high FROM eligible
), tagged AS (
  SELECT CASE
      WHEN customer_id IS NULL THEN 1
      WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 2
      WHEN quantity IS NULL OR quantity <= 0 THEN 3
      WHEN unit_price IS NULL OR lower(CAST(unit_price AS VARCHAR)) = 'nan' OR unit_price <= 0 THEN 4
      WHEN NOT coalesce(unit_price >= low AND unit_price <= high, false) THEN 5
    END AS step
  FROM order_lines, bounds
), rules(step, rule) AS (
  VALUES (1, 'missing_customer'), (2, 'cancelled'), (3, 'quantity'), (4, 'price'), (5, 'price_outlier')
)
SELECT CAST(r.step AS INTEGER) AS step, r.rule,
       CAST((SELECT count(*) FROM tagged t WHERE t.step = r.step) AS BIGINT) AS removed
FROM rules r ORDER BY r.step
