WITH clean AS (
  SELECT trim(crop, ' ') AS crop, trim(state, ' ') AS state, yield
  FROM crop_yield_raw
  WHERE yield IS NULL OR (yield > 0 AND yield <= 1000)
)
SELECT 'Clean Data Statistics' AS analysis_type,
       count(*) AS clean_records,
       count(DISTINCT crop) AS unique_crops,
       count(DISTINCT state) AS unique_states,
       min(yield) AS min_yield,
       max(yield) AS max_yield,
       avg(CAST(yield AS DOUBLE)) AS avg_yield,
       stddev_pop(CAST(yield AS DOUBLE)) AS std_dev_yield
FROM clean
