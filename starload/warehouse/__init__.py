"""Keyed warehouse tables in Parquet or a SQL database, with validated, atomic loads."""
