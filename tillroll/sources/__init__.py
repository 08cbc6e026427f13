"""Sources and sinks: CSV exports, partitioned Parquet layout, catalog tables with post-load checks, JDBC."""
