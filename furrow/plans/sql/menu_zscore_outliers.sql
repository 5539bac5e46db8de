WITH s AS (SELECT avg(CAST(calories AS DOUBLE)) AS mu_calories, stddev_pop(CAST(calories AS DOUBLE)) AS sd_calories, avg(CAST(total_fat AS DOUBLE)) AS mu_total_fat, stddev_pop(CAST(total_fat AS DOUBLE)) AS sd_total_fat, avg(CAST(protein AS DOUBLE)) AS mu_protein, stddev_pop(CAST(protein AS DOUBLE)) AS sd_protein, avg(CAST(carbohydrates AS DOUBLE)) AS mu_carbohydrates, stddev_pop(CAST(carbohydrates AS DOUBLE)) AS sd_carbohydrates, avg(CAST(sodium AS DOUBLE)) AS mu_sodium, stddev_pop(CAST(sodium AS DOUBLE)) AS sd_sodium, avg(CAST(sugars AS DOUBLE)) AS mu_sugars, stddev_pop(CAST(sugars AS DOUBLE)) AS sd_sugars FROM menu_items),
z AS (
  SELECT m.*, CASE WHEN sd_calories <> 0 THEN (CAST(calories AS DOUBLE) - mu_calories) / sd_calories END AS z_calories, CASE WHEN sd_total_fat <> 0 THEN (CAST(total_fat AS DOUBLE) - mu_total_fat) / sd_total_fat END AS z_total_fat, CASE WHEN sd_protein <> 0 THEN (CAST(protein AS DOUBLE) - mu_protein) / sd_protein END AS z_protein, CASE WHEN sd_carbohydrates <> 0 THEN (CAST(carbohydrates AS DOUBLE) - mu_carbohydrates) / sd_carbohydrates END AS z_carbohydrates, CASE WHEN sd_sodium <> 0 THEN (CAST(sodium AS DOUBLE) - mu_sodium) / sd_sodium END AS z_sodium, CASE WHEN sd_sugars <> 0 THEN (CAST(sugars AS DOUBLE) - mu_sugars) / sd_sugars END AS z_sugars
  FROM menu_items m, s
)
SELECT row_no, item, calories, total_fat, protein, carbohydrates, sodium, sugars FROM z
WHERE coalesce(abs(z_calories) > 3, false) OR coalesce(abs(z_total_fat) > 3, false) OR coalesce(abs(z_protein) > 3, false) OR coalesce(abs(z_carbohydrates) > 3, false) OR coalesce(abs(z_sodium) > 3, false) OR coalesce(abs(z_sugars) > 3, false)
