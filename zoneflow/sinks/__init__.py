"""Result tables: day-partitioned Parquet with idempotent writes and retention."""
