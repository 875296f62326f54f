"""Data sources and storage: the warehouse, table directories and CSV files."""
