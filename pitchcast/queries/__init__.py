"""Ready-to-run queries over a directory of Parquet tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data also take
`warehouse_dir`, which defaults to a new directory under `spark.checkpoint.dir`. `data_dir` is never modified.
Each `*_sql` module provides DuckDB reference SQL for the corresponding query module, used by tests to verify results.
"""
