SELECT * FROM menu_items ORDER BY row_no LIMIT 5
