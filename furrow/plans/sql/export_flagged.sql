WITH flagged AS (
  SELECT id, trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state,
         area, production, annual_rainfall, fertilizer, pesticide, yield,
         CASE WHEN yield = 0 THEN 'zero_yield'
              WHEN yield > 1000 THEN 'extreme_value'
              WHEN yield < 0 THEN 'outlier'
              ELSE 'clean' END AS data_quality_flag
  FROM crop_yield_raw
)
SELECT crop, crop_year, season, state, area, production, annual_rainfall, fertilizer, pesticide, yield,
       data_quality_flag,
       CASE data_quality_flag
         WHEN 'outlier' THEN 'Negative yield - data error'
         WHEN 'zero_yield' THEN 'Zero yield - investigate crop failure or data entry error'
         ELSE 'Extreme yield value - requires validation' END AS cleaning_notes
FROM flagged
WHERE data_quality_flag <> 'clean'
ORDER BY CASE data_quality_flag WHEN 'outlier' THEN 1 WHEN 'zero_yield' THEN 2 ELSE 3 END,
         crop_year DESC NULLS LAST, id
