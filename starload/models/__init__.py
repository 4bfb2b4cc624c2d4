"""Forecasting, scoring and recommendation models trained on warehouse data, with evaluation data held out."""
