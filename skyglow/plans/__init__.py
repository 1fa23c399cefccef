"""Query entry points: each takes ``(spark, tables_dir)`` and returns a
DataFrame over the landed tables in that folder (``<name>.parquet``)."""
