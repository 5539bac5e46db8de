WITH pairs AS (
  SELECT CAST(total_fat AS DOUBLE) AS x, CAST(calories AS DOUBLE) AS y FROM menu_items WHERE total_fat IS NOT NULL AND calories IS NOT NULL
), rr AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pairs),
r AS (
  SELECT CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS xlo, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS xhi,
         CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS ylo, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS yhi FROM rr
), gx AS (
  SELECT *, least(greatest(CAST(floor((x - xlo) / (xhi - xlo) * 30.0) AS BIGINT), 0), 29) AS a,
            least(greatest(CAST(floor((y - ylo) / (yhi - ylo) * 30.0) AS BIGINT), 0), 29) AS b
  FROM pairs, r
)
SELECT CAST(CASE WHEN x < CASE WHEN a >= 30 THEN xhi ELSE xlo + CAST(a AS DOUBLE) * ((xhi - xlo) / 30.0) END THEN a - 1
                 WHEN x >= CASE WHEN a + 1 >= 30 THEN xhi ELSE xlo + CAST(a + 1 AS DOUBLE) * ((xhi - xlo) / 30.0) END AND a <> 29 THEN a + 1
                 ELSE a END + 1 AS INTEGER) AS x_bin,
       CAST(CASE WHEN y < CASE WHEN b >= 30 THEN yhi ELSE ylo + CAST(b AS DOUBLE) * ((yhi - ylo) / 30.0) END THEN b - 1
                 WHEN y >= CASE WHEN b + 1 >= 30 THEN yhi ELSE ylo + CAST(b + 1 AS DOUBLE) * ((yhi - ylo) / 30.0) END AND b <> 29 THEN b + 1
                 ELSE b END + 1 AS INTEGER) AS y_bin,
       count(*) AS count
FROM gx GROUP BY ALL
