"""Reading and writing: input files, sorted Parquet, versioned tables and catalog tables."""
