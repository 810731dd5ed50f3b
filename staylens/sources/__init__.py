"""I/O for tables, CSV and JSON files, and the shared working directory."""
