"""Vehicle-loan underwriting, portfolio risk and sales analytics on Apache Spark."""

from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy

__all__ = ["STANDARD_AS_OF", "STANDARD_POLICY", "Policy"]
