"""Sources and sinks: files, stored tables, event streams and the event lake."""
