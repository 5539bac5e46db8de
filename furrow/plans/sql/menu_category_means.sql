SELECT category, avg(calories) AS calories, avg(calories_from_fat) AS calories_from_fat, avg(total_fat) AS total_fat, avg(total_fat_daily_value) AS total_fat_daily_value, avg(saturated_fat) AS saturated_fat, avg(trans_fat) AS trans_fat, avg(cholesterol) AS cholesterol, avg(sodium) AS sodium, avg(sodium_daily_value) AS sodium_daily_value, avg(carbohydrates) AS carbohydrates, avg(dietary_fiber) AS dietary_fiber, avg(sugars) AS sugars, avg(protein) AS protein, avg(vitamin_c_daily_value) AS vitamin_c_daily_value
FROM menu_items WHERE category IS NOT NULL GROUP BY category ORDER BY category
