"""Table upkeep for append-only Parquet tables: files, compaction, history, catalog."""
