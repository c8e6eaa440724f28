"""Ready-made jobs and examples that apply the library to a web shop's warehouse.

Every query takes a SparkSession and the folder containing the shop's Parquet tables. Queries that
persist data write to a new folder under ``spark.checkpoint.dir``. Each module has a matching ``_sql``
module with reference queries in DuckDB SQL, and the tests compare their results.
"""
