"""Locale-independent number and string formatting for memos and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"


def format_dollars(amount: ColumnOrName, places: int = 0) -> Column:
    """Format an amount like ``$31,500``, or ``$1,204.50`` with two places. Ties round to even."""
    return F.concat(F.lit("$"), F.format_number(amount, places))


def format_percentage(fraction: ColumnOrName, places: int = 1) -> Column:
    """Format a fraction as a percentage like ``87.5%``, without thousands separators."""
    digits = F.replace(F.format_number(as_column(fraction) * 100, places), F.lit(","))
    return F.concat(digits, F.lit("%"))


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Replace each ``{}`` placeholder with the corresponding value, or ``N/A`` if it is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts.append(F.coalesce(as_column(value).cast("string"), F.lit(NOT_AVAILABLE)))
        if suffix:
            parts.append(F.lit(suffix))
    return F.concat(*parts)
