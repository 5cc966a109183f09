-- Up to five products per customer that go with one it has bought, surest first.
WITH bought AS (SELECT DISTINCT customer_id, stock_code FROM ({clean_lines}) WHERE stock_code IS NOT NULL),
pair AS ({products_bought_together}),
suggests AS (
  SELECT stock_code_a AS because_of, stock_code_b AS stock_code, confidence_ab AS confidence FROM pair
  UNION ALL SELECT stock_code_b, stock_code_a, confidence_ba FROM pair
), candidate AS (
  SELECT b.customer_id, s.*, row_number() OVER (PARTITION BY b.customer_id, s.stock_code ORDER BY s.confidence DESC, s.because_of) AS place
  FROM bought b JOIN suggests s ON b.stock_code = s.because_of
  WHERE regexp_matches(s.because_of, '^[0-9]{5}') AND regexp_matches(s.stock_code, '^[0-9]{5}')
    AND NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = s.stock_code)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS rank,
       stock_code, because_of, confidence
FROM candidate WHERE place = 1 QUALIFY rank <= 5
