-- The nine house columns of the sale history, the expected result of a CSV round trip.
-- DuckDB SQL over the input tables, registered as views under their names.
SELECT mediumIncome, houseAge, numberOfRooms, numberOfBedrooms, population, averageOccupation, latitude, longitude, price FROM house_history
