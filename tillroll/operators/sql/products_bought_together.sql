-- Pairs of products that at least one in a hundred orders hold together.
WITH clean AS ({clean_lines}),
held AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE stock_code IS NOT NULL AND invoice_no <> ''),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
product AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
pair AS (
  SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS orders
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY ALL
)
SELECT stock_code_a, stock_code_b, orders, orders / total.n AS share, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       orders / a.n / (b.n / total.n) AS lift
FROM pair JOIN product a ON a.stock_code = stock_code_a JOIN product b ON b.stock_code = stock_code_b, total
WHERE 100 * orders >= total.n
