WITH counts AS (
  SELECT 1 AS pos, 'row_no' AS "column", count(*) FILTER (WHERE row_no IS NULL) AS missing FROM menu_items
  UNION ALL SELECT 2, 'category', count(*) FILTER (WHERE category IS NULL) FROM menu_items
  UNION ALL SELECT 3, 'item', count(*) FILTER (WHERE item IS NULL) FROM menu_items
  UNION ALL SELECT 4, 'serving_size', count(*) FILTER (WHERE serving_size IS NULL) FROM menu_items
  UNION ALL SELECT 5, 'calories', count(*) FILTER (WHERE calories IS NULL) FROM menu_items
  UNION ALL SELECT 6, 'calories_from_fat', count(*) FILTER (WHERE calories_from_fat IS NULL) FROM menu_items
  UNION ALL SELECT 7, 'total_fat', count(*) FILTER (WHERE total_fat IS NULL) FROM menu_items
  UNION ALL SELECT 8, 'total_fat_daily_value', count(*) FILTER (WHERE total_fat_daily_value IS NULL) FROM menu_items
  UNION ALL SELECT 9, 'saturated_fat', count(*) FILTER (WHERE saturated_fat IS NULL) FROM menu_items
  UNION ALL SELECT 10, 'trans_fat', count(*) FILTER (WHERE trans_fat IS NULL) FROM menu_items
  UNION ALL SELECT 11, 'cholesterol', count(*) FILTER (WHERE cholesterol IS NULL) FROM menu_items
  UNION ALL SELECT 12, 'sodium', count(*) FILTER (WHERE sodium IS NULL) FROM menu_items
  UNION ALL SELECT 13, 'sodium_daily_value', count(*) FILTER (WHERE sodium_daily_value IS NULL) FROM menu_items
  UNION ALL SELECT 14, 'carbohydrates', count(*) FILTER (WHERE carbohydrates IS NULL) FROM menu_items
  UNION ALL SELECT 15, 'dietary_fiber', count(*) FILTER (WHERE dietary_fiber IS NULL) FROM menu_items
  UNION ALL SELECT 16, 'sugars', count(*) FILTER (WHERE sugars IS NULL) FROM menu_items
  UNION ALL SELECT 17, 'protein', count(*) FILTER (WHERE protein IS NULL) FROM menu_items
  UNION ALL SELECT 18, 'vitamin_c_daily_value', count(*) FILTER (WHERE vitamin_c_daily_value IS NULL) FROM menu_items
)
SELECT "column", CAST(missing AS BIGINT) AS missing FROM counts ORDER BY pos
