"""Data sinks: partitioned Parquet tables whose writes can be retried after an interruption."""
