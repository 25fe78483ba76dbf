"""Level-payment loan formulas. Rates are monthly fractions and terms are in months."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_fraction(monthly_rate: Column, term: Column) -> Column:
    """Compute ``1 - (1 + r)^-n``, used by both formulas below. Zero for an interest-free loan."""
    return 1 - F.pow(1 + monthly_rate, -term.cast("double"))


def level_payment(
    principal: Column, monthly_rate: Column, term: Column, discount: Column
) -> Column:
    """Compute the fixed monthly payment on ``principal``, given its ``discount_fraction``."""
    return F.when(discount == 0, principal / term).otherwise(
        principal * monthly_rate / discount
    )


def present_value(
    payment: Column, monthly_rate: Column, term: Column, discount: Column
) -> Column:
    """Compute the principal repaid by a monthly ``payment``, given the ``discount_fraction``."""
    return F.when(discount == 0, payment * term).otherwise(
        payment * discount / monthly_rate
    )
