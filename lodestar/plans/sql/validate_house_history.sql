-- Sale rows with a missing field and the first such field.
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
SELECT sale_id, CASE WHEN mediumIncome IS NULL THEN 'mediumIncome' WHEN houseAge IS NULL THEN 'houseAge' WHEN numberOfRooms IS NULL THEN 'numberOfRooms' WHEN numberOfBedrooms IS NULL THEN 'numberOfBedrooms' WHEN population IS NULL THEN 'population' WHEN averageOccupation IS NULL THEN 'averageOccupation' WHEN latitude IS NULL THEN 'latitude' WHEN longitude IS NULL THEN 'longitude' WHEN price IS NULL THEN 'price' END AS field
FROM normalized WHERE NOT (mediumIncome IS NOT NULL AND houseAge IS NOT NULL AND numberOfRooms IS NOT NULL AND numberOfBedrooms IS NOT NULL AND population IS NOT NULL AND averageOccupation IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL)
