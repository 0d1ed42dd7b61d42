-- One-row quality summary of the sale history.
-- DuckDB SQL over the input tables, registered as views under their names.
WITH normalized AS (
  SELECT sale_id,
         CAST(mediumIncome AS DOUBLE) AS mediumIncome,
         TRY_CAST(trunc(houseAge) AS INTEGER) AS houseAge,
         TRY_CAST(trunc(numberOfRooms) AS INTEGER) AS numberOfRooms,
         TRY_CAST(trunc(numberOfBedrooms) AS INTEGER) AS numberOfBedrooms,
         CAST(population AS DOUBLE) AS population,
         CAST(averageOccupation AS DOUBLE) AS averageOccupation,
         CAST(latitude AS DOUBLE) AS latitude,
         CAST(longitude AS DOUBLE) AS longitude,
         CAST(price AS DOUBLE) AS price
  FROM house_history
),
flagged AS (
  SELECT sale_id,
         mediumIncome IS NOT NULL AND houseAge IS NOT NULL AND numberOfRooms IS NOT NULL
           AND numberOfBedrooms IS NOT NULL AND population IS NOT NULL AND averageOccupation IS NOT NULL
           AND latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL AS usable,
         mediumIncome IS NOT NULL AND houseAge IS NOT NULL AND numberOfRooms IS NOT NULL
           AND numberOfBedrooms IS NOT NULL AND population IS NOT NULL AND averageOccupation IS NOT NULL
           AND latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NULL AS no_price
  FROM normalized
)
SELECT count(*) AS rows,
       count(DISTINCT sale_id) AS sales,
       count(*) - count(DISTINCT sale_id) AS repeated,
       count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE NOT usable) AS rejected,
       count(*) FILTER (WHERE no_price) AS no_price
FROM flagged
