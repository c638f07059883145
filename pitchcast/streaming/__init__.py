"""Structured Streaming jobs that update warehouse tables as pages, shots and results arrive."""
