WITH long AS (
  SELECT row_no, 1 AS pos, 'calories' AS "column", CAST(calories AS DOUBLE) AS v FROM menu_items
  UNION ALL SELECT row_no, 2, 'total_fat', CAST(total_fat AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 3, 'protein', CAST(protein AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 4, 'carbohydrates', CAST(carbohydrates AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 5, 'sodium', CAST(sodium AS DOUBLE) FROM menu_items
  UNION ALL SELECT row_no, 6, 'sugars', CAST(sugars AS DOUBLE) FROM menu_items
)
, vals AS (SELECT * FROM long WHERE v IS NOT NULL),
q AS (SELECT pos, "column", count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY pos, "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT vals.row_no, vals."column", vals.v AS value FROM vals JOIN f ON vals.pos = f.pos WHERE vals.v < f.lo OR vals.v > f.hi
