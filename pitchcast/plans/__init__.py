"""Batch jobs: each combines operators and models, commits to a warehouse and is safe to rerun."""
