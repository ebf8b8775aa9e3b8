"""Data sources: text exports, typed snapshots, Parquet folders and JDBC databases."""
