-- Invoices whose lines disagree on customer, time or country.
SELECT invoice_no, count(*) AS lines,
       count(DISTINCT regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customers,
       count(DISTINCT invoice_ts) AS times, count(DISTINCT country) AS countries
FROM order_lines
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING count(DISTINCT regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) > 1
    OR count(DISTINCT invoice_ts) > 1 OR count(DISTINCT country) > 1
