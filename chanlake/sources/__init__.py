"""Sources and sinks: Parquet tables, CSV files, raw deliveries, zip archives."""
