-- Lines failing a row-level rule, unchanged, with the first rule they fail.
SELECT * FROM (
  SELECT *, CASE
      WHEN customer_id IS NULL THEN 'missing_customer'
      WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancelled'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
      WHEN unit_price IS NULL OR lower(CAST(unit_price AS VARCHAR)) = 'nan' OR unit_price <= 0 THEN 'price'
    END AS reason
  FROM order_lines
) WHERE reason IS NOT NULL
