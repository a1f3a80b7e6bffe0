"""Jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``."""
