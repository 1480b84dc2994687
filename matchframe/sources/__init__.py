"""Sources and sinks: Parquet tables, workbooks, relational databases,
ingest with quarantine, appends, and committed multi-table writes."""
