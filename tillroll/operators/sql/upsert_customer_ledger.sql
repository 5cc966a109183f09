-- The ledger merged with the period's clean lines.
WITH clean AS ({clean_lines}),
rfm AS ({rfm_table}),
act AS (
  SELECT customer_id, min(invoice_ts) AS p_first, max(invoice_ts) AS p_last,
         count(DISTINCT invoice_no) AS p_invoices, sum(CAST(amount AS DECIMAL(28, 9))) AS p_spend,
         max(loaded_at) AS p_loaded
  FROM clean GROUP BY customer_id
)
SELECT coalesce(l.customer_id, a.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN l.first_purchase_ts
            ELSE least(coalesce(l.first_purchase_ts, a.p_first), coalesce(a.p_first, l.first_purchase_ts)) END
         AS first_purchase_ts,
       CASE WHEN a.customer_id IS NULL THEN l.last_purchase_ts
            ELSE greatest(coalesce(l.last_purchase_ts, a.p_last), coalesce(a.p_last, l.last_purchase_ts)) END
         AS last_purchase_ts,
       CASE WHEN a.customer_id IS NULL THEN l.invoice_count ELSE coalesce(l.invoice_count, 0) + a.p_invoices END
         AS invoice_count,
       CASE WHEN a.customer_id IS NULL THEN l.total_spend
            WHEN l.customer_id IS NULL THEN CAST(a.p_spend AS DOUBLE)
            ELSE CAST(CAST(l.total_spend AS DECIMAL(28, 9)) + a.p_spend AS DOUBLE) END AS total_spend,
       CASE WHEN a.customer_id IS NULL THEN l.last_segment ELSE coalesce(r.segment, l.last_segment) END
         AS last_segment,
       CASE WHEN a.customer_id IS NULL THEN l.updated_at ELSE a.p_loaded END AS updated_at
FROM customer_ledger l
FULL OUTER JOIN act a ON l.customer_id = a.customer_id
LEFT JOIN rfm r ON r.customer_id = coalesce(l.customer_id, a.customer_id)
