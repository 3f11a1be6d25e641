SELECT category FROM staged_sales WHERE category IS NOT NULL GROUP BY category
