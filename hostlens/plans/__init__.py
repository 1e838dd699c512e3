"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, tables_dir)``: ``tables_dir`` holds the
input tables as ``<name>.parquet``. Jobs that store intermediate tables or
report files write them to a fresh run folder below the shared
``spark.checkpoint.dir`` and return the result as a DataFrame.
"""
