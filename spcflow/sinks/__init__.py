"""Table sinks: metrics and alerts tables, Parquet and JDBC."""
