"""The fixed order-status codes of the event log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes and their labels, as the operational database defines them.
STATUS_LABELS: dict[int, str] = {
    1: "Order Received",
    2: "Pending Delivery",
    3: "Delivery In Progress",
    4: "Delivered",
    5: "Cancelled",
    6: "Returned",
}

RECEIVED, PENDING, IN_PROGRESS, DELIVERED, CANCELLED, RETURNED = 1, 2, 3, 4, 5, 6
VALID_STATUSES: tuple[int, ...] = tuple(STATUS_LABELS)


def status_label(code: Column) -> Column:
    """Label of a status code; NULL for an unknown code."""
    expr = None
    for status, label in STATUS_LABELS.items():
        expr = (F.when(code == status, F.lit(label)) if expr is None
                else expr.when(code == status, F.lit(label)))
    return expr


def is_known_status(code: Column) -> Column:
    return code.isin(*VALID_STATUSES)
