SELECT CAST(row_number() OVER (ORDER BY sodium, row_no) AS INTEGER) AS rank, row_no, item, sodium
FROM menu_items WHERE sodium IS NOT NULL ORDER BY sodium, row_no LIMIT 5
