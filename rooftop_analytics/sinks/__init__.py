"""Writers for Parquet datasets, versioned tables, databases and binary matrices."""
