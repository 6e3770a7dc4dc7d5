"""Sources and sinks: input tables, stored tables, message logs, Avro files and databases."""
