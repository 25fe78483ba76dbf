"""Crash-safe storage for outputs and intermediate results."""
