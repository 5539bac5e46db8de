WITH long AS (
  SELECT row_no, 1 AS pos, 'calories' AS "column", CAST(calories AS DOUBLE) AS v FROM menu_items
  UNION ALL SELECT row_no, 2, 'calories_from_fat', CAST(calories_from_fat AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 3, 'total_fat', CAST(total_fat AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 4, 'total_fat_daily_value', CAST(total_fat_daily_value AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 5, 'saturated_fat', CAST(saturated_fat AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 6, 'trans_fat', CAST(trans_fat AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 7, 'cholesterol', CAST(cholesterol AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 8, 'sodium', CAST(sodium AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 9, 'sodium_daily_value', CAST(sodium_daily_value AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 10, 'carbohydrates', CAST(carbohydrates AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 11, 'dietary_fiber', CAST(dietary_fiber AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 12, 'sugars', CAST(sugars AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 13, 'protein', CAST(protein AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 14, 'vitamin_c_daily_value', CAST(vitamin_c_daily_value AS DOUBLE) FROM menu_items
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY pos, "column" ORDER BY pos
