"""Column expressions that read an access-log line."""
