"""Reading, landing and writing tables: Parquet sources, CSV landing, snapshots, JSON records."""
