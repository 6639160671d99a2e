"""Sources and sinks: Parquet folders, relational databases, text backups and versioned stores."""
