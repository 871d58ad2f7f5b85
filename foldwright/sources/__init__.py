"""Input table schemas, readers and job output management."""
