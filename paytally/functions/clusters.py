"""Payer frequency clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from paytally.rules import UNKNOWN

# Maps each cluster label to its minimum order count per payer.
CLUSTER_MIN_ORDERS = {"1": 1, "2": 2, "3 - 5": 3, "6 - 10": 6, "10+": 11}


def cluster_label(order_count: str) -> Column:
    """Map an order count (column name or SQL) to its cluster label; ``'-'`` for zero or null."""
    cases = [
        f"WHEN ({order_count}) >= {min_orders} THEN '{label}'"
        for label, min_orders in CLUSTER_MIN_ORDERS.items()
    ]
    return expr(f"CASE {' '.join(reversed(cases))} ELSE '{UNKNOWN}' END")
