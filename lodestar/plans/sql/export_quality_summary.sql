-- Per export: lines, parsed, complete and rejected rows, repeated lines.
-- DuckDB SQL over the input tables, registered as views under their names.
WITH split AS (
  SELECT export_id, line_no, string_split(line, ',') AS cells
  FROM project_export_lines
  WHERE line_no > 0 AND line <> ''
),
cells AS (
  SELECT export_id, line_no,
         regexp_replace(cells[1], '^"(.*)"$', '\1') AS c0,
         regexp_replace(cells[2], '^"(.*)"$', '\1') AS c1,
         regexp_replace(cells[3], '^"(.*)"$', '\1') AS c2,
         regexp_replace(cells[4], '^"(.*)"$', '\1') AS c3,
         regexp_replace(cells[5], '^"(.*)"$', '\1') AS c4,
         regexp_replace(cells[6], '^"(.*)"$', '\1') AS c5,
         regexp_replace(cells[7], '^"(.*)"$', '\1') AS c6,
         regexp_replace(cells[8], '^"(.*)"$', '\1') AS c7,
         regexp_replace(cells[9], '^"(.*)"$', '\1') AS c8,
         regexp_replace(cells[10], '^"(.*)"$', '\1') AS c9
  FROM split
),
parsed AS (
  SELECT CAST(export_id AS BIGINT) AS export_id, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN regexp_full_match(c0, '-?[0-9]+') THEN TRY_CAST(c0 AS BIGINT) END AS projectid,
         CASE WHEN regexp_full_match(c1, '-?[0-9]+') THEN TRY_CAST(c1 AS INTEGER) END AS project_status,
         CASE WHEN regexp_full_match(c2, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(c2 AS DOUBLE) END AS percent_complete,
         CASE WHEN regexp_full_match(c3, '-?[0-9]+') THEN TRY_CAST(c3 AS INTEGER) END AS project_duration_days,
         CASE WHEN regexp_full_match(c4, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(c4 AS DOUBLE) END AS days_elapsed,
         CASE WHEN regexp_full_match(c5, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(c5 AS DOUBLE) END AS labor_estimated,
         CASE WHEN regexp_full_match(c6, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(c6 AS DOUBLE) END AS labor_actual,
         CASE WHEN regexp_full_match(c7, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(c7 AS DOUBLE) END AS labor_basesum,
         CASE WHEN regexp_full_match(c8, '-?[0-9]+') THEN TRY_CAST(c8 AS INTEGER) END AS teamcount,
         CASE WHEN regexp_full_match(c9, '-?[0-9]+') THEN TRY_CAST(c9 AS INTEGER) END AS taskcount
  FROM cells
),
per_line AS (
  SELECT export_id, min(exported_at) AS exported_at, count(*) AS lines FROM project_export_lines GROUP BY export_id
),
per_row AS (
  SELECT export_id, count(*) AS parsed,
         CAST(sum(CASE WHEN projectid IS NOT NULL AND project_status IS NOT NULL AND percent_complete IS NOT NULL AND project_duration_days IS NOT NULL AND days_elapsed IS NOT NULL AND labor_estimated IS NOT NULL AND labor_actual IS NOT NULL AND labor_basesum IS NOT NULL AND teamcount IS NOT NULL AND taskcount IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS complete
  FROM parsed GROUP BY export_id
),
repeats AS (
  SELECT a.export_id, count(*) AS repeated
  FROM project_export_lines a JOIN project_export_lines b
    ON a.export_id = b.export_id AND b.line_no = a.line_no - 1
  WHERE a.line_no > 1 AND a.line = b.line
  GROUP BY a.export_id
)
SELECT CAST(l.export_id AS BIGINT) AS export_id, l.exported_at, l.lines,
       coalesce(r.parsed, 0) AS parsed, coalesce(r.complete, 0) AS complete,
       coalesce(r.parsed, 0) - coalesce(r.complete, 0) AS rejected,
       coalesce(p.repeated, 0) AS repeated
FROM per_line l LEFT JOIN per_row r USING (export_id) LEFT JOIN repeats p USING (export_id)
