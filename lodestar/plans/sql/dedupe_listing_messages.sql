-- One record per (topic, partition, offset).
-- DuckDB SQL over the input tables, registered as views under their names.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM listing_messages
