WITH long AS (
  SELECT 1 AS pos, 'category' AS "column", category AS value, row_no FROM menu_items
  UNION ALL SELECT 2, 'item', item, row_no FROM menu_items
  UNION ALL SELECT 3, 'serving_size', serving_size, row_no FROM menu_items
), per_value AS (
  SELECT pos, "column", value, count(*) AS freq, min(row_no) AS first_row
  FROM long WHERE value IS NOT NULL GROUP BY pos, "column", value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY freq DESC, first_row) AS rn FROM per_value
), cols AS (
  SELECT * FROM (VALUES (1, 'category'), (2, 'item'), (3, 'serving_size')) t(pos, "column")
)
SELECT c."column",
       CAST(coalesce((SELECT sum(freq) FROM per_value p WHERE p.pos = c.pos), 0) AS BIGINT) AS count,
       CAST((SELECT count(*) FROM per_value p WHERE p.pos = c.pos) AS BIGINT) AS "unique",
       r.value AS top, r.freq AS freq
FROM cols c LEFT JOIN ranked r ON r.pos = c.pos AND r.rn = 1
ORDER BY c.pos
