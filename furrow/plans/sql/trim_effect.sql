WITH labels AS (
  SELECT 1 AS pos, 'crop' AS "column", crop AS value FROM crop_yield_raw
  UNION ALL SELECT 2, 'season', season FROM crop_yield_raw
  UNION ALL SELECT 3, 'state', state FROM crop_yield_raw
)
SELECT "column",
       count(DISTINCT value) AS raw_distinct,
       count(DISTINCT trim(value, ' ')) AS trimmed_distinct,
       CAST(count(*) FILTER (WHERE value <> trim(value, ' ')) AS BIGINT) AS rows_changed,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_rows
FROM labels
GROUP BY pos, "column"
ORDER BY pos
