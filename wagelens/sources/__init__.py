"""I/O for input tables, delivered files, CSV output, persisted tables and scratch storage."""
