SELECT 'Yield Distribution' AS analysis_type,
       count(*) AS total_records,
       min(yield) AS min_yield,
       max(yield) AS max_yield,
       avg(CAST(yield AS DOUBLE)) AS avg_yield,
       stddev_pop(CAST(yield AS DOUBLE)) AS std_dev_yield,
       CAST(count(*) FILTER (WHERE yield = 0) AS BIGINT) AS zero_yield_count,
       CAST(count(*) FILTER (WHERE yield > 1000) AS BIGINT) AS extreme_high_yield_count
FROM crop_yield_raw
