"""Writers: text report folders, Parquet folders, versioned keyed tables and the event table."""
