"""Ready-made queries over a folder of tables.

Each function takes a SparkSession and the folder holding the input tables
(``project_export_lines``, ``house_history``, ``listing_messages``, one Parquet
table each) and returns the query's result as a DataFrame.
"""
