SELECT city, max(COLUMNS(['state', 'country', 'continent']))
FROM staged_sales
WHERE city IS NOT NULL
GROUP BY city
