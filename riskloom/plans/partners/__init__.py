"""Flatten raw affiliate API responses into a single partner table."""
