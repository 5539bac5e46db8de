SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name AS original,
       regexp_replace(replace(lower(column_name), ' ', '_'), '[()/%]', '', 'g') AS normalised
FROM information_schema.columns
WHERE table_name = 'menu_items'
ORDER BY ordinal_position
