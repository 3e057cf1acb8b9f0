"""Reading and writing tables, CSV files, registry snapshots and models."""
