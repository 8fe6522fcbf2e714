"""Reading and writing: table scans, text sinks, JDBC, catalog tables, file copies."""
