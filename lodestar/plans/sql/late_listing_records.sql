-- Records more than an hour older than the newest earlier record of their partition.
-- DuckDB SQL over the input tables, registered as views under their names.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM listing_messages
),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM records
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(earlier_max) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS delay_seconds
FROM scanned
WHERE epoch_us(earlier_max) - epoch_us("timestamp") > 3600000000
