"""Sources and sinks: table reads, bronze landing, ingest work lists, writers."""
