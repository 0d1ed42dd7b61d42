-- Payload text of every message record.
-- DuckDB SQL over the input tables, registered as views under their names.
SELECT decode(value) AS value FROM listing_messages
