"""Data quality checks for the warehouse, and diagnostics for raw feeds and rejected rows."""
