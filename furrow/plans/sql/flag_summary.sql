WITH flagged AS (
  SELECT CASE WHEN yield = 0 THEN 'zero_yield'
              WHEN yield > 1000 THEN 'extreme_value'
              WHEN yield < 0 THEN 'outlier'
              ELSE 'clean' END AS data_quality_flag
  FROM crop_yield_raw
), counts AS (
  SELECT data_quality_flag, count(*) AS record_count FROM flagged GROUP BY data_quality_flag
), total AS (
  SELECT sum(record_count) AS n FROM counts
)
SELECT 'Post-Cleaning Summary' AS analysis_type,
       data_quality_flag,
       record_count,
       CAST((record_count * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS percentage
FROM counts, total
ORDER BY record_count DESC, data_quality_flag
