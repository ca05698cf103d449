"""Jobs that ingest, audit, scan and export the raw data lake's JSON Lines and CSV files."""
