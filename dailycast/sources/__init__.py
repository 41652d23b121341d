"""Input tables, CSV and Parquet sinks, and the shared workspace for job output."""
