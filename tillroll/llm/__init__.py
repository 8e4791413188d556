"""Preparing text for training language models: deduplication, filters, mixing and formatting."""
