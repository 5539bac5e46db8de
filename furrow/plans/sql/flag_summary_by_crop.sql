WITH flagged AS (
  SELECT trim(crop, ' ') AS crop,
         CASE WHEN yield = 0 THEN 'zero_yield'
              WHEN yield > 1000 THEN 'extreme_value'
              WHEN yield < 0 THEN 'outlier'
              ELSE 'clean' END AS f
  FROM crop_yield_raw
), counts AS (
  SELECT crop,
         count(*) AS records,
         CAST(count(*) FILTER (WHERE f = 'clean') AS BIGINT) AS clean_rows,
         CAST(count(*) FILTER (WHERE f = 'outlier') AS BIGINT) AS outlier_rows,
         CAST(count(*) FILTER (WHERE f = 'zero_yield') AS BIGINT) AS zero_yield_rows,
         CAST(count(*) FILTER (WHERE f = 'extreme_value') AS BIGINT) AS extreme_rows
  FROM flagged
  GROUP BY crop
)
SELECT crop, records, clean_rows, outlier_rows, zero_yield_rows, extreme_rows,
       CAST(((records - clean_rows) * 20000 + records) // (2 * records) AS DOUBLE) / 100 AS flagged_percent
FROM counts
ORDER BY flagged_percent DESC, records DESC, crop ASC NULLS LAST
