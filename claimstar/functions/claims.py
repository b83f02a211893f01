"""Business rules for claim headers. Status comparisons are case-sensitive: ``paid`` does not match ``Paid``."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Network statuses. A provider without a network row is treated as out of network.
IN_NETWORK = "In-Network"
OUT_OF_NETWORK = "Out-of-Network"

# A payment may exceed the allowed amount by this factor before it counts as an overpayment.
OVERPAYMENT_TOLERANCE = Decimal("1.05")


def is_paid() -> Column:
    return expr("claim_status = 'Paid'")


def is_denied() -> Column:
    return expr("claim_status = 'Denied'")


def paid_within_allowed(tolerance: Decimal = OVERPAYMENT_TOLERANCE) -> Column:
    """Check whether the paid amount is at most the allowed amount times ``tolerance``, without rounding."""
    return col("total_paid") <= col("total_allowed") * Decimal(str(tolerance))
