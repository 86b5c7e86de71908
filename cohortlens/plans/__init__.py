"""End-to-end jobs. Each takes ``(spark, tables_dir)`` plus keyword
parameters with the report's defaults, reads the input tables from
``tables_dir`` and returns a DataFrame."""
