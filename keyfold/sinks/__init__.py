"""Writers: text lines, JDBC tables, topics and user-defined sinks."""
