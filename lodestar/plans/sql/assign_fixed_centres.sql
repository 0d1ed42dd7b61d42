-- Nearest of the six lowest-id projects, ties to the lower index.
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
current AS (
  SELECT projectid, project_status, percent_complete, project_duration_days, days_elapsed, labor_estimated, labor_actual, labor_basesum, teamcount, taskcount
  FROM parsed
  WHERE projectid IS NOT NULL AND project_status IS NOT NULL AND percent_complete IS NOT NULL AND project_duration_days IS NOT NULL AND days_elapsed IS NOT NULL AND labor_estimated IS NOT NULL AND labor_actual IS NOT NULL AND labor_basesum IS NOT NULL AND teamcount IS NOT NULL AND taskcount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY projectid ORDER BY export_id DESC, line_no DESC) = 1
),
points AS (
  SELECT *, CAST(project_status AS DOUBLE) AS x0, CAST(percent_complete AS DOUBLE) AS x1, CAST(project_duration_days AS DOUBLE) AS x2, CAST(days_elapsed AS DOUBLE) AS x3, CAST(labor_estimated AS DOUBLE) AS x4, CAST(labor_actual AS DOUBLE) AS x5, CAST(labor_basesum AS DOUBLE) AS x6, CAST(teamcount AS DOUBLE) AS x7, CAST(taskcount AS DOUBLE) AS x8 FROM current
),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY projectid) - 1 AS INTEGER) AS cluster, CAST(project_status AS DOUBLE) AS x0, CAST(percent_complete AS DOUBLE) AS x1, CAST(project_duration_days AS DOUBLE) AS x2, CAST(days_elapsed AS DOUBLE) AS x3, CAST(labor_estimated AS DOUBLE) AS x4, CAST(labor_actual AS DOUBLE) AS x5, CAST(labor_basesum AS DOUBLE) AS x6, CAST(teamcount AS DOUBLE) AS x7, CAST(taskcount AS DOUBLE) AS x8
  FROM current ORDER BY projectid LIMIT 6
),
assigned AS (
  SELECT p.projectid, p.project_status, c.cluster, (p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) AS distance
  FROM points p CROSS JOIN centres c
  QUALIFY row_number() OVER (PARTITION BY p.projectid ORDER BY (p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8), c.cluster) = 1
)
SELECT projectid, cluster FROM assigned
