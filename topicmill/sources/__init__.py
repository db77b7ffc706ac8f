"""Sources and sinks for messages, schemas and table rows."""
