WITH m AS (SELECT category, avg(sugars) AS avg_sugars FROM menu_items WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY avg_sugars ASC NULLS LAST, category) AS INTEGER) AS rank, category, avg_sugars
FROM m ORDER BY rank
