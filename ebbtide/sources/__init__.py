"""Read logs from Parquet and JSON Lines, and persist job output to shared storage."""
