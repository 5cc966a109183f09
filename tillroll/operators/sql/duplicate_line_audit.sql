-- Groups of lines equal in every business column, with two or more rows.
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       count(*) AS copies, count(DISTINCT loaded_at) AS loads
FROM order_lines
GROUP BY ALL
HAVING count(*) >= 2
