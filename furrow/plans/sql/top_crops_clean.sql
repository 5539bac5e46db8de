WITH clean AS (
  SELECT trim(crop, ' ') AS crop, yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
), groups AS (
  SELECT crop,
         count(*) AS records,
         CAST(round(sum(yield) / count(yield), 2) AS DOUBLE) AS avg_yield,
         CAST(round(min(yield), 2) AS DOUBLE) AS min_yield,
         CAST(round(max(yield), 2) AS DOUBLE) AS max_yield
  FROM clean
  GROUP BY crop
  HAVING count(*) >= 10
)
SELECT 'Top Crops by Yield' AS analysis_type, crop, records, avg_yield, min_yield, max_yield
FROM groups
ORDER BY avg_yield DESC NULLS LAST, crop ASC NULLS LAST
LIMIT 15
