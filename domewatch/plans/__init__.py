"""Named queries over a directory of tables, each a function of ``(spark, data_dir)``.

A companion module ``x_sql`` holds the DuckDB reference queries that tests compare ``x`` against.
"""
