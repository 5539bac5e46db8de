WITH s AS (
  SELECT avg(CAST(calories AS DOUBLE)) AS mu_calories, stddev_pop(CAST(calories AS DOUBLE)) AS sd_calories, avg(CAST(total_fat AS DOUBLE)) AS mu_total_fat, stddev_pop(CAST(total_fat AS DOUBLE)) AS sd_total_fat, avg(CAST(protein AS DOUBLE)) AS mu_protein, stddev_pop(CAST(protein AS DOUBLE)) AS sd_protein, avg(CAST(carbohydrates AS DOUBLE)) AS mu_carbohydrates, stddev_pop(CAST(carbohydrates AS DOUBLE)) AS sd_carbohydrates, avg(CAST(sodium AS DOUBLE)) AS mu_sodium, stddev_pop(CAST(sodium AS DOUBLE)) AS sd_sodium, avg(CAST(sugars AS DOUBLE)) AS mu_sugars, stddev_pop(CAST(sugars AS DOUBLE)) AS sd_sugars
  FROM menu_items
), marked AS (
  SELECT m.*,
         CASE WHEN calories = 0 THEN CASE WHEN protein > 0 THEN CAST('Infinity' AS DOUBLE) WHEN protein < 0 THEN CAST('-Infinity' AS DOUBLE) END
            ELSE CAST(protein AS DOUBLE) / CAST(calories AS DOUBLE) * 100.0 END AS protein_per_100cal,
         CASE WHEN protein = 0 THEN CASE WHEN total_fat > 0 THEN CAST('Infinity' AS DOUBLE) WHEN total_fat < 0 THEN CAST('-Infinity' AS DOUBLE) END
            ELSE CAST(total_fat AS DOUBLE) / CAST(protein AS DOUBLE) END AS fat_protein_ratio,
         row_no > min(row_no) OVER (PARTITION BY category, item, serving_size, calories, calories_from_fat, total_fat, total_fat_daily_value, saturated_fat, trans_fat, cholesterol, sodium, sodium_daily_value, carbohydrates, dietary_fiber, sugars, protein, vitamin_c_daily_value) AS is_duplicate,
         coalesce(sd_calories <> 0 AND abs(CAST(calories AS DOUBLE) - mu_calories) / sd_calories > 3, false) OR coalesce(sd_total_fat <> 0 AND abs(CAST(total_fat AS DOUBLE) - mu_total_fat) / sd_total_fat > 3, false) OR coalesce(sd_protein <> 0 AND abs(CAST(protein AS DOUBLE) - mu_protein) / sd_protein > 3, false) OR coalesce(sd_carbohydrates <> 0 AND abs(CAST(carbohydrates AS DOUBLE) - mu_carbohydrates) / sd_carbohydrates > 3, false) OR coalesce(sd_sodium <> 0 AND abs(CAST(sodium AS DOUBLE) - mu_sodium) / sd_sodium > 3, false) OR coalesce(sd_sugars <> 0 AND abs(CAST(sugars AS DOUBLE) - mu_sugars) / sd_sugars > 3, false) AS is_zscore_outlier
  FROM menu_items m, s
)
SELECT row_no, category, item, serving_size, calories, calories_from_fat, total_fat, total_fat_daily_value, saturated_fat, trans_fat, cholesterol, sodium, sodium_daily_value, carbohydrates, dietary_fiber, sugars, protein, vitamin_c_daily_value, protein_per_100cal, fat_protein_ratio, is_duplicate, is_zscore_outlier
FROM marked
