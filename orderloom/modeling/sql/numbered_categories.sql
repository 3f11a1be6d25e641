SELECT row_number() OVER (ORDER BY category) AS category_id, category
FROM staged_sales
WHERE category IS NOT NULL
GROUP BY category
