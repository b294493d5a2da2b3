"""Ready-to-run queries of the form ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``NAME.parquet``. Queries that write data use a new
directory under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent
DuckDB SQL, which the tests use as a reference.
"""
