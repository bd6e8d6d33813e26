"""Data I/O: table schemas, CSV landing files, stored tables and exports."""
