"""Data sources and sinks: folders, day-partitioned tables, topics and SQL databases."""
