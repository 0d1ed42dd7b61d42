-- Sale rows in house record types.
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
)
SELECT * FROM normalized
