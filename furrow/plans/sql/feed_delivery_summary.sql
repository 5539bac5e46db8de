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
  SELECT file_name, line_no, line,
         CASE WHEN NOT shaped THEN 'field_count' WHEN too_long THEN 'too_long' WHEN bad_number THEN 'bad_number' END AS reason
  FROM checked
)
, headers AS (
  SELECT file_name, bool_or(text = 'crop,crop_year,season,state,area,production,annual_rainfall,fertilizer,pesticide,yield') AS header_ok
  FROM stripped WHERE line_no = 1 GROUP BY file_name
), per_file AS (
  SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
  FROM crop_feed_lines GROUP BY file_name
), counts AS (
  SELECT file_name, count(*) AS data_lines,
         count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM classified GROUP BY file_name
)
SELECT p.file_name, p.deliveries, p.first_received, p.last_received,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(c.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected,
       coalesce(h.header_ok, false) AS header_ok
FROM per_file p LEFT JOIN counts c ON c.file_name = p.file_name LEFT JOIN headers h ON h.file_name = p.file_name
