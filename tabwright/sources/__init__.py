"""Read and write CSV files, Parquet tables and small documents on any Hadoop file system."""
