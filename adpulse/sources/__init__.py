"""Readers: the event log topic (Kafka or its Parquet export), archived lines and typed tables."""
