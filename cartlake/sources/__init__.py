"""Data sources and sinks: topics, date-partitioned tables and shared scratch storage."""
