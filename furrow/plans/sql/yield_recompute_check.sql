WITH checked AS (
  SELECT trim(crop, ' ') AS crop,
         abs(CAST(yield AS DOUBLE) - CAST(production AS DOUBLE) / CAST(area AS DOUBLE)) AS d,
         CAST(production AS DOUBLE) / CAST(area AS DOUBLE) AS r
  FROM crop_yield_raw
  WHERE area > 0 AND production IS NOT NULL AND yield IS NOT NULL
)
SELECT crop,
       count(*) AS checked,
       CAST(count(*) FILTER (WHERE d > 0.01 * greatest(1.0, abs(r))) AS BIGINT) AS mismatched,
       max(d) AS max_abs_diff
FROM checked
GROUP BY crop
ORDER BY mismatched DESC, crop ASC NULLS LAST
