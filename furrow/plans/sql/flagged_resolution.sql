WITH flagged AS (
    SELECT id, "yield", production,
           CASE WHEN "yield" = 0 THEN 'zero_yield' WHEN "yield" > 1000 THEN 'extreme_value' ELSE 'outlier' END AS data_quality_flag,
           CASE WHEN area > 0 AND production >= 0 THEN CAST(production AS DOUBLE) / CAST(area AS DOUBLE) END AS computed_yield
    FROM crop_yield_raw
    WHERE "yield" <= 0 OR "yield" > 1000
), judged AS (
    SELECT *,
           CASE WHEN computed_yield IS NULL THEN 'undecided'
                WHEN "yield" = 0 AND production = 0 THEN 'crop_failure'
                WHEN abs(CAST("yield" AS DOUBLE) - computed_yield) <= 0.01 * computed_yield THEN 'confirmed'
                ELSE 'entry_error' END AS verdict
    FROM flagged
)
SELECT id, data_quality_flag, "yield", computed_yield, verdict,
       CASE verdict WHEN 'entry_error' THEN computed_yield WHEN 'undecided' THEN NULL ELSE CAST("yield" AS DOUBLE) END AS resolved_yield
FROM judged
