"""Predefined queries that run the library against a data folder.

Every query is a function `(spark, data_dir) -> DataFrame`. Queries that write output use a new subfolder
of `spark.checkpoint.dir` and return the data read back from it. Each module has a companion `<module>_sql.py`
with reference queries in plain DuckDB SQL, which the tests use to verify the exact results.
"""
