"""Reconstruct the history that loads overwrite, using the raw deliveries.

Windows are partitioned by customer, product or sale after cleaning, which leaves at most one row per key and delivery.
"""
