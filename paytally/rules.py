"""Business definitions shared by every report."""

from dataclasses import dataclass
from datetime import date

from paytally.periods import DayRange

# The status_id that means "paid" in each fact table. Anything else, null included, is a reject.
INVOICE_SUCCESS = 2
PAYOUT_SUCCESS = 4

# Placeholder for an unknown summary dimension value.
UNKNOWN = "-"


@dataclass(frozen=True)
class Rules:
    """Order filters and time zones used for reporting.

    Attributes:
        zone: Time zone for day boundaries in the summary and most reports.
        card_zone: Time zone for day boundaries in the card table.
        history: Date range, in ``zone``, whose invoices count towards a payer's frequency cluster.
        order_type_marker: Invoices are reported if their type name contains this substring
            (case-insensitive).
        payout_clients: Payouts are reported for these clients only.
    """

    zone: str = "Europe/Moscow"
    card_zone: str = "UTC"
    history: DayRange = DayRange(first=date(2025, 4, 1))
    order_type_marker: str = "H2H"
    payout_clients: tuple[int, ...] = (3960, 3949)


DEFAULT_RULES = Rules()
