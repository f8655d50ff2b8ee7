"""Writers for Parquet directories, versioned tables and topics."""
