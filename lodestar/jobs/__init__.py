"""Command-line entry points for the end-to-end jobs (run with spark-submit)."""
