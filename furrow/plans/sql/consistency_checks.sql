SELECT 'Area-Production Consistency' AS analysis_type,
       count(*) AS total_records,
       CAST(count(*) FILTER (WHERE area > 0 AND production = 0) AS BIGINT) AS zero_production_with_area,
       CAST(count(*) FILTER (WHERE area = 0 AND production > 0) AS BIGINT) AS production_without_area,
       CAST(count(*) FILTER (WHERE area > 0 AND production > 0 AND yield = 0) AS BIGINT) AS zero_yield_with_production
FROM crop_yield_raw
