-- Customers whose clean lines carry two or more countries.
WITH clean AS ({clean_lines})
SELECT customer_id, list_sort(list(DISTINCT country)) AS countries, count(*) AS lines
FROM clean WHERE country IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT country) >= 2
