"""Table schemas, typed readers and the Parquet table store."""
