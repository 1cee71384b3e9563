"""End-to-end jobs: one function per named query, each taking (spark, tables_dir).

``tables_dir`` is the folder holding the input tables as '<name>.parquet'. Jobs that
write tables put them in a fresh folder below the shared ``spark.checkpoint.dir``.
"""
