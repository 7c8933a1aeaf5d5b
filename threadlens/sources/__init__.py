"""Data I/O: declared schemas, files, raw response pages and stored tables."""
