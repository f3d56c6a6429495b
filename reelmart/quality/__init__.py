"""Data quality checks on the operational data: constraint violations, revenue leakage and duplicates."""

from reelmart.quality.anomalies import (
    duplicate_customer_groups,
    overlapping_rentals,
    repeated_payments,
    revenue_reconciliation,
)
from reelmart.quality.checks import (
    check_foreign_key,
    check_length,
    check_not_null,
    check_precision,
    check_primary_key,
)

__all__ = [
    "check_primary_key",
    "check_foreign_key",
    "check_not_null",
    "check_length",
    "check_precision",
    "revenue_reconciliation",
    "repeated_payments",
    "overlapping_rentals",
    "duplicate_customer_groups",
]
