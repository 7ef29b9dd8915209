"""Forecasting models: per-series models fitted in grouped tasks, and models pooled over series."""
