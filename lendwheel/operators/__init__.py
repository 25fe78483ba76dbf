"""Analyses implemented as DataFrame transformations.

Unless an operator documents otherwise, string comparisons are exact, nulls form their own group,
and rows are not deduplicated. Sums and means ignore nulls and return null if no values remain.
"""
