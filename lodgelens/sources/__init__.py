"""I/O for input tables, CSV exports and job output directories."""
