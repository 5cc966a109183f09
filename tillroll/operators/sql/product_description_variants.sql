-- Stock codes under two or more exact descriptions.
SELECT stock_code, count(DISTINCT description) AS variants,
       list_sort(list(DISTINCT description)) AS descriptions, count(*) AS lines
FROM order_lines
WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code
HAVING count(DISTINCT description) >= 2
