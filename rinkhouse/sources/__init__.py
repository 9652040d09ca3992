"""Sources and sinks: schema-checked file readers, the HTTP fetch and JDBC."""
