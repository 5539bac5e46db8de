WITH clean AS (
  SELECT trim(state, ' ') AS state, yield, production
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
), groups AS (
  SELECT state,
         count(*) AS records,
         CAST(round(sum(yield) / count(yield), 2) AS DOUBLE) AS avg_yield,
         CAST(sum(production) AS BIGINT) AS total_production
  FROM clean
  GROUP BY state
)
SELECT 'State Productivity' AS analysis_type, state, records, avg_yield, total_production
FROM groups
ORDER BY avg_yield DESC NULLS LAST, state ASC NULLS LAST
LIMIT 15
