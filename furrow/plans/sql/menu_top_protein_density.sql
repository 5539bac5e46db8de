WITH r AS (SELECT row_no, item, CASE WHEN calories = 0 THEN CASE WHEN protein > 0 THEN CAST('Infinity' AS DOUBLE) WHEN protein < 0 THEN CAST('-Infinity' AS DOUBLE) END
            ELSE CAST(protein AS DOUBLE) / CAST(calories AS DOUBLE) * 100.0 END AS protein_per_100cal FROM menu_items)
SELECT CAST(row_number() OVER (ORDER BY protein_per_100cal DESC, row_no) AS INTEGER) AS rank, row_no, item, protein_per_100cal
FROM r WHERE protein_per_100cal IS NOT NULL ORDER BY protein_per_100cal DESC, row_no LIMIT 5
