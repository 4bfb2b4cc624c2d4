"""Readers for sales CSV files, the paginated customer API, SQL databases, JSON staging and Parquet tables."""
