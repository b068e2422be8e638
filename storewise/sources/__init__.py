"""Sources and sinks: staging schema, table reads, CSV drops, JDBC and catalog storage."""
