"""Cleaning rules that transform raw sales, customer and stock rows into warehouse rows."""
