"""Text corpus preparation for LLM training: extraction, filtering, deduplication and packing.

Row-level operators return their input with result columns added. An input column with the same
name as a result column is overwritten; all other columns pass through unchanged.
"""
