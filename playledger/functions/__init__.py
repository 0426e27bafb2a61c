"""Row-level rules as Spark column expressions. All run in the JVM and support both batch and streaming."""
