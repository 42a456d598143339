"""Sources and sinks: files, message logs, relational databases and stored tables."""
