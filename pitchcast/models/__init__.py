"""Forecast models: definitions, batch fitting across many runs, and prediction."""
