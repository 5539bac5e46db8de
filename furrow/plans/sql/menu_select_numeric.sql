SELECT row_no, calories, calories_from_fat, total_fat, total_fat_daily_value, saturated_fat, trans_fat, cholesterol, sodium, sodium_daily_value, carbohydrates, dietary_fiber, sugars, protein, vitamin_c_daily_value FROM menu_items
