"""Date helpers that are independent of the session time zone and parser settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_strict_date(date_str: ColumnOrName) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    date_str = as_column(date_str)
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def month_prefix(date_str: ColumnOrName) -> Column:
    """Return the first seven characters of a date string (``yyyy-MM`` if it is well formed)."""
    return F.substring(date_str, 1, 7)


def to_month_index(date_col: ColumnOrName) -> Column:
    """Convert a date to months since January of year zero, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(month_index: ColumnOrName) -> Column:
    """Format an index from ``to_month_index`` as ``yyyy-MM``."""
    month_index = as_column(month_index)
    return F.format_string(
        "%04d-%02d", F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
