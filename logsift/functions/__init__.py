"""Column expressions that read the fields of a raw access-log line."""
