"""Output sinks: timestamped exports, persisted tables and a reporting endpoint. No sink overwrites or deletes data."""
