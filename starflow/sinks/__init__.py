"""Output sinks: the Parquet warehouse, a relational database, backups and exports."""
