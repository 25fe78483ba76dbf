"""The three rounding modes used in reports, implemented with floating-point arithmetic.

=====================  =====  =====  =====  ==========================================
function               0.125  2.675  1.005  used for
=====================  =====  =====  =====  ==========================================
``round_half_away``    0.13   2.68   1.01   sales and loan-book reports
``round_half_even``    0.12   2.68   1.00   the portfolio review and the tier summary
``round_binary``       0.12   2.67   1.00   underwriting, where limits are cent-exact
=====================  =====  =====  =====  ==========================================

The first two are for computed values. They detect ties within a tolerance that absorbs the
floating-point error of sums and divisions, so results do not depend on summation order. Stored
values have no such error and are rounded directly with Spark's built-in ``round``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, as_column

# Doubles of this magnitude or greater are always integers and need no rounding.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round to ``places`` decimals, with decimal ties rounded away from zero."""
    value = as_column(value)
    scaled = value * 10.0**places
    return _round_scaled(
        value, scaled + F.signum(scaled) * _tie_tolerance(scaled), places
    )


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Round to ``places`` decimals, with decimal ties rounded to even (banker's rounding)."""
    value = as_column(value)
    scaled = value * 10.0**places
    nearest_half = F.rint(scaled * 2) / 2
    is_near_half = F.abs(scaled - nearest_half) <= _tie_tolerance(scaled)
    return _round_scaled(
        value, F.when(is_near_half, nearest_half).otherwise(scaled), places
    )


def round_binary(column: str, places: int) -> Column:
    """Round the named column's exact binary value, ties to even, matching Python's ``round``.

    Scaling can produce a false tie when the value is just above or below one. The sign of the
    product's exact rounding error breaks that tie. The error is computed by scaling the value's
    high and low bits separately (Dekker, 1971), which is exact for up to ten decimal places.
    """
    value, scale = f"`{column}`", f"{10**places}D"
    scaled = f"({value} * {scale})"
    high_bits = f"float({value})"
    error = f"({high_bits} * {scale} - {scaled}) + ({value} - {high_bits}) * {scale}"
    tie_correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) * 0.5D, 0D)"
    )
    is_roundable = f"abs({value}) < {_MIN_INTEGRAL_DOUBLE / 10**places}D"
    rounded = (
        f"if({is_roundable}, rint({scaled} + {tie_correction}) / {scale} + 0D, {value})"
    )
    # Spark codegen puts chained projections in one method, which the JVM will not JIT-compile above
    # 8,000 bytes, making underwriting eight times slower. Repeating the expression triggers
    # subexpression elimination, which evaluates it once in a separate method.
    return F.expr(f"least({rounded}, {rounded})")


def _tie_tolerance(scaled: Column) -> Column:
    """Return the tolerance for detecting a tie, in units of the last retained decimal place."""
    return F.least(F.abs(scaled) * 1e-15 + 1e-7, F.lit(0.01))


def _round_scaled(value: Column, scaled: Column, places: int) -> Column:
    scale = 10.0**places
    # Adding zero normalises -0.0 to 0.0.
    return F.when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE / scale, F.rint(scaled) / scale + 0.0
    ).otherwise(value)
