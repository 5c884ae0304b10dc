"""Sources and sinks: declared schemas, source scans, views and stored tables."""
