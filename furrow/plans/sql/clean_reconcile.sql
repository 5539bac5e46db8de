WITH flagged AS (
  SELECT CASE WHEN yield = 0 THEN 'zero_yield'
              WHEN yield > 1000 THEN 'extreme_value'
              WHEN yield < 0 THEN 'outlier'
              ELSE 'clean' END AS f
  FROM crop_yield_raw
), counts AS (
  SELECT count(*) AS raw_rows,
         CAST(count(*) FILTER (WHERE f = 'clean') AS BIGINT) AS clean_rows,
         CAST(count(*) FILTER (WHERE f = 'outlier') AS BIGINT) AS outlier_rows,
         CAST(count(*) FILTER (WHERE f = 'zero_yield') AS BIGINT) AS zero_yield_rows,
         CAST(count(*) FILTER (WHERE f = 'extreme_value') AS BIGINT) AS extreme_rows
  FROM flagged
)
SELECT raw_rows, clean_rows, outlier_rows, zero_yield_rows, extreme_rows,
       clean_rows + outlier_rows + zero_yield_rows + extreme_rows = raw_rows AS balanced
FROM counts
