"""Ready-made jobs over the rental-housing feeds.  Each takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet file per feed table, and returns a DataFrame.  Jobs that
write tables use a fresh folder below the session's ``spark.checkpoint.dir``."""
