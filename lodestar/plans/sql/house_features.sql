-- Eight features and the label of every usable sale.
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
SELECT DISTINCT sale_id, [CAST(mediumIncome AS DOUBLE), CAST(houseAge AS DOUBLE), CAST(numberOfRooms AS DOUBLE), CAST(numberOfBedrooms AS DOUBLE), CAST(population AS DOUBLE), CAST(averageOccupation AS DOUBLE), CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE)] AS features, price AS label
FROM normalized WHERE mediumIncome IS NOT NULL AND houseAge IS NOT NULL AND numberOfRooms IS NOT NULL AND numberOfBedrooms IS NOT NULL AND population IS NOT NULL AND averageOccupation IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL
