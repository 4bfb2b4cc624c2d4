"""Load, check and report on a retail star-schema warehouse with PySpark."""

__version__ = "0.1.0"
