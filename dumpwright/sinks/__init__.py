"""Table sinks: Parquet snapshots and JDBC."""
