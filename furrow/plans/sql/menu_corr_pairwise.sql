WITH m AS (
  SELECT *, CASE WHEN calories = 0 THEN CASE WHEN protein > 0 THEN CAST('Infinity' AS DOUBLE) WHEN protein < 0 THEN CAST('-Infinity' AS DOUBLE) END
            ELSE CAST(protein AS DOUBLE) / CAST(calories AS DOUBLE) * 100.0 END AS protein_per_100cal, CASE WHEN protein = 0 THEN CASE WHEN total_fat > 0 THEN CAST('Infinity' AS DOUBLE) WHEN total_fat < 0 THEN CAST('-Infinity' AS DOUBLE) END
            ELSE CAST(total_fat AS DOUBLE) / CAST(protein AS DOUBLE) END AS fat_protein_ratio FROM menu_items
), long AS (
  SELECT row_no, 1 AS pos, 'calories' AS name, CAST(calories AS DOUBLE) AS v FROM m
  UNION ALL SELECT row_no, 2, 'calories_from_fat', CAST(calories_from_fat AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 3, 'total_fat', CAST(total_fat AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 4, 'total_fat_daily_value', CAST(total_fat_daily_value AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 5, 'saturated_fat', CAST(saturated_fat AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 6, 'trans_fat', CAST(trans_fat AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 7, 'cholesterol', CAST(cholesterol AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 8, 'sodium', CAST(sodium AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 9, 'sodium_daily_value', CAST(sodium_daily_value AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 10, 'carbohydrates', CAST(carbohydrates AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 11, 'dietary_fiber', CAST(dietary_fiber AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 12, 'sugars', CAST(sugars AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 13, 'protein', CAST(protein AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 14, 'vitamin_c_daily_value', CAST(vitamin_c_daily_value AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 15, 'protein_per_100cal', CAST(protein_per_100cal AS DOUBLE) FROM m
  UNION ALL SELECT row_no, 16, 'fat_protein_ratio', CAST(fat_protein_ratio AS DOUBLE) FROM m
), finite AS (
  SELECT row_no, pos, name, CASE WHEN isfinite(v) THEN v END AS v FROM long
), names AS (SELECT DISTINCT pos, name FROM finite), pairs AS (
  SELECT x.name AS col_x, y.name AS col_y,
         count(*) FILTER (WHERE x.v IS NOT NULL AND y.v IS NOT NULL) AS n,
         CASE WHEN regr_count(y.v, x.v) >= 2 AND regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
              THEN CASE WHEN x.name = y.name THEN 1.0 ELSE regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END END AS r
  FROM finite x JOIN finite y ON x.row_no = y.row_no
  GROUP BY x.name, y.name
)
SELECT col_x, col_y, n, r FROM pairs
