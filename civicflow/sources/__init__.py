"""Table sources and sinks: extracts, snapshots, JDBC, stored tables."""
