WITH counts AS (
  SELECT 1 AS position, 'row_no' AS "column", count(row_no) AS non_null FROM menu_items
  UNION ALL SELECT 2, 'category', count(category) FROM menu_items
  UNION ALL SELECT 3, 'item', count(item) FROM menu_items
  UNION ALL SELECT 4, 'serving_size', count(serving_size) FROM menu_items
  UNION ALL SELECT 5, 'calories', count(calories) FROM menu_items
  UNION ALL SELECT 6, 'calories_from_fat', count(calories_from_fat) FROM menu_items
  UNION ALL SELECT 7, 'total_fat', count(total_fat) FROM menu_items
  UNION ALL SELECT 8, 'total_fat_daily_value', count(total_fat_daily_value) FROM menu_items
  UNION ALL SELECT 9, 'saturated_fat', count(saturated_fat) FROM menu_items
  UNION ALL SELECT 10, 'trans_fat', count(trans_fat) FROM menu_items
  UNION ALL SELECT 11, 'cholesterol', count(cholesterol) FROM menu_items
  UNION ALL SELECT 12, 'sodium', count(sodium) FROM menu_items
  UNION ALL SELECT 13, 'sodium_daily_value', count(sodium_daily_value) FROM menu_items
  UNION ALL SELECT 14, 'carbohydrates', count(carbohydrates) FROM menu_items
  UNION ALL SELECT 15, 'dietary_fiber', count(dietary_fiber) FROM menu_items
  UNION ALL SELECT 16, 'sugars', count(sugars) FROM menu_items
  UNION ALL SELECT 17, 'protein', count(protein) FROM menu_items
  UNION ALL SELECT 18, 'vitamin_c_daily_value', count(vitamin_c_daily_value) FROM menu_items
), types AS (
  SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                                     WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'menu_items'
)
SELECT CAST(c.position AS INTEGER) AS position, c."column", t.data_type, c.non_null
FROM counts c JOIN types t ON t.column_name = c."column"
ORDER BY c.position
