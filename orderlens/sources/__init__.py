"""Sources and sinks: Parquet tables, raw CSV files, landed files, stored reports."""
