"""Sources and sinks: declared-schema reads, landed CSV lines, the table store."""
