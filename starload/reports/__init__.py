"""Warehouse reports: revenue, products, customers, stock, baskets and sketch-based estimates."""
