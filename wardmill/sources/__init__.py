"""I/O for tables, CSV files, file manifests, keyed tables and the shared work directory."""
