"""Structured Streaming jobs over an inbox of deliveries. Each run processes the available data, then stops."""
