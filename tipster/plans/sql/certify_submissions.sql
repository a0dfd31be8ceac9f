WITH objs AS (
  SELECT DISTINCT bucket AS challenge, bucket, path,
         regexp_extract(path, '^(artifacts|evaluation)/([^/]+)/', 1) AS kind,
         regexp_extract(path, '^(artifacts|evaluation)/([^/]+)/', 2) AS user_id,
         length(string_split(path, '/')[-1]) - length(replace(string_split(path, '/')[-1], '.', '')) = 1 AS counted
  FROM objects WHERE regexp_matches(path, '^(artifacts|evaluation)/([^/]+)/')
),
pred_files AS (SELECT * FROM objs WHERE kind = 'evaluation' AND counted),
lines AS (
  SELECT l.bucket, l.path, l.line_no,
         string_split(CASE WHEN ends_with(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1)
                           ELSE l.line END, ',') AS f
  FROM submission_lines l JOIN pred_files p USING (bucket, path)
),
file_checks AS (
  SELECT bucket, path,
         coalesce(bool_or(CASE WHEN line_no = 0 THEN len(f) = 3 END), false) AS column_count,
         coalesce(bool_or(CASE WHEN line_no = 0 THEN f = ['OBS_DATE', 'Ticker', 'pred'] END), false) AS column_names,
         NOT bool_or(line_no <> 0 AND (
             coalesce(f[1], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
             OR coalesce(f[2], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
             OR coalesce(f[3], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None'))) AS not_null
  FROM lines GROUP BY ALL
),
checked AS (
  SELECT p.challenge, p.user_id,
         bool_and(coalesce(c.column_count, false)) AS column_count,
         bool_and(coalesce(c.column_names, false)) AS column_names,
         bool_and(coalesce(c.not_null, false)) AS not_null
  FROM pred_files p LEFT JOIN file_checks c USING (bucket, path) GROUP BY ALL
),
counts AS (
  SELECT challenge, user_id,
         count(*) FILTER (WHERE kind = 'artifacts' AND counted) AS n_models,
         count(*) FILTER (WHERE kind = 'evaluation' AND counted) AS n_prediction_files
  FROM objs GROUP BY ALL
),
joined AS (
  SELECT n.*, coalesce(c.column_count, false) AS cc, coalesce(c.column_names, false) AS cn,
         coalesce(c.not_null, false) AS nn
  FROM counts n LEFT JOIN checked c USING (challenge, user_id)
),
failed AS (
  SELECT challenge, user_id, n_models, n_prediction_files,
         list_filter([CASE WHEN NOT cc THEN 'column_count' END, CASE WHEN NOT cn THEN 'column_names' END,
                      CASE WHEN n_models < 1 THEN 'model_count' END, CASE WHEN NOT nn THEN 'not_null' END,
                      CASE WHEN n_prediction_files <> 1 THEN 'prediction_count' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM joined
)
SELECT challenge, user_id, n_models, n_prediction_files, len(failed) = 0 AS certified, failed FROM failed
