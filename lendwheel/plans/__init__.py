"""Predefined queries that apply operators to the tables in a data directory."""
