WITH first AS (
  SELECT file_name, line_no, arg_min(line, received_at) AS line
  FROM crop_feed_lines
  GROUP BY file_name, line_no
), stripped AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM first
), data AS (
  SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw,
         regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS grammar_ok
  FROM stripped
  WHERE line_no > 1 AND text <> ''
), fields AS (
  SELECT file_name, line_no, line, grammar_ok AND len(raw) = 10 AS shaped,
         list_transform(raw, lambda f: CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '^"(.*)"$', 1), '""', '"') ELSE f END) AS v
  FROM data
), checked AS (
  SELECT *,
         coalesce(length(v[1]) > 100 OR length(v[3]) > 50 OR length(v[4]) > 100, false) AS too_long,
         NOT (
           (v[2] IN ('', 'NA') OR (regexp_full_match(v[2], '[+-]?[0-9]+') AND TRY_CAST(v[2] AS INTEGER) IS NOT NULL))
           AND (v[6] IN ('', 'NA') OR (regexp_full_match(v[6], '[+-]?[0-9]+') AND TRY_CAST(v[6] AS BIGINT) IS NOT NULL))
           AND (v[5] IN ('', 'NA') OR (regexp_full_match(v[5], '[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(v[5] AS DECIMAL(15,2)) IS NOT NULL))
           AND (v[7] IN ('', 'NA') OR (regexp_full_match(v[7], '[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(v[7] AS DECIMAL(10,2)) IS NOT NULL))
           AND (v[8] IN ('', 'NA') OR (regexp_full_match(v[8], '[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(v[8] AS DECIMAL(15,2)) IS NOT NULL))
           AND (v[9] IN ('', 'NA') OR (regexp_full_match(v[9], '[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(v[9] AS DECIMAL(15,2)) IS NOT NULL))
           AND (v[10] IN ('', 'NA') OR (regexp_full_match(v[10], '[+-]?(?:[0-9]+(?:\.[0-9]{0,6})?|\.[0-9]{1,6})') AND TRY_CAST(v[10] AS DECIMAL(15,6)) IS NOT NULL))
         ) AS bad_number
  FROM fields
), classified AS (
  SELECT file_name, line_no, line, v,
         CASE WHEN NOT shaped THEN 'field_count' WHEN too_long THEN 'too_long' WHEN bad_number THEN 'bad_number' END AS reason
  FROM checked
)
SELECT CASE WHEN v[1] IN ('', 'NA') THEN NULL ELSE v[1] END AS crop,
       TRY_CAST(CASE WHEN v[2] IN ('', 'NA') THEN NULL ELSE v[2] END AS INTEGER) AS crop_year,
       CASE WHEN v[3] IN ('', 'NA') THEN NULL ELSE v[3] END AS season,
       CASE WHEN v[4] IN ('', 'NA') THEN NULL ELSE v[4] END AS state,
       TRY_CAST(CASE WHEN v[5] IN ('', 'NA') THEN NULL ELSE v[5] END AS DECIMAL(15,2)) AS area,
       TRY_CAST(CASE WHEN v[6] IN ('', 'NA') THEN NULL ELSE v[6] END AS BIGINT) AS production,
       TRY_CAST(CASE WHEN v[7] IN ('', 'NA') THEN NULL ELSE v[7] END AS DECIMAL(10,2)) AS annual_rainfall,
       TRY_CAST(CASE WHEN v[8] IN ('', 'NA') THEN NULL ELSE v[8] END AS DECIMAL(15,2)) AS fertilizer,
       TRY_CAST(CASE WHEN v[9] IN ('', 'NA') THEN NULL ELSE v[9] END AS DECIMAL(15,2)) AS pesticide,
       TRY_CAST(CASE WHEN v[10] IN ('', 'NA') THEN NULL ELSE v[10] END AS DECIMAL(15,6)) AS yield,
       file_name, line_no
FROM classified
WHERE reason IS NULL
