"""Sources and sinks: Parquet release tables, spreadsheet workbooks, ingest manifests."""
