"""End-to-end jobs. Each ``(spark, data_dir)`` function reads the tables it needs
from ``data_dir`` and returns a DataFrame; the DataFrame-level functions beside
them take already loaded tables."""
