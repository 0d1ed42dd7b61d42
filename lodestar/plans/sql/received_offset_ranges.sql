-- Unbroken ranges of received offsets per topic partition, and the offsets missing before each.
-- DuckDB SQL over the input tables, registered as views under their names.
WITH records AS (
  SELECT topic, "partition", "offset", min("timestamp") AS "timestamp"
  FROM listing_messages GROUP BY ALL
),
numbered AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM records
),
runs AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
         arg_min("timestamp", "offset") AS first_at, arg_max("timestamp", "offset") AS last_at
  FROM numbered GROUP BY topic, "partition", run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before
FROM runs
