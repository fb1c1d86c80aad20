"""Writers: quarantined tables, text lines, JSON, Parquet, JDBC, key/value."""
