"""Run configuration: institution settings and rule parameters.

Institution values (own bank name, own organisation) have no built-in
default: they describe the bank being screened and must be supplied.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """A reporting period: history is every row booked at or before ``end``; the
    period is the part of it booked at or after ``start``."""

    start: datetime
    end: datetime

    @staticmethod
    def trailing_week(now: datetime | None = None) -> "Period":
        """The daily run's default: eight days ago to one day ago, at the current time of day."""
        now = now or datetime.now()
        return Period(now - timedelta(days=8), now - timedelta(days=1))

    @staticmethod
    def of(start: str, end: str) -> "Period":
        return Period(datetime.fromisoformat(start), datetime.fromisoformat(end))


@dataclass(frozen=True)
class ScreenConfig:
    """Everything a screening run needs besides its inputs.

    ``own_bank`` is the bank's name as it appears in narrations, ``own_organisation`` its
    registered organisation name.
    """

    own_bank: str
    own_organisation: str
    # Single-transaction wallet limits by GL product name.
    wallet_limits: dict = field(default_factory=lambda: {
        "Everyday Wallet": Decimal("1000000.00"),
        "Trader Wallet": Decimal("10000000.00"),
    })
    # Payment references that free-text reversals of the plain ``reverse`` kind point to.
    reverse_references: tuple[str, ...] = ()
    # Reversal tokens are looked up in narrations by this many characters at most; longer ones
    # are then confirmed against the whole narration.
    token_key_length: int = 32
    # Smallest time bucket used to split busy accounts in windowed rules.
    min_bucket: timedelta = timedelta(hours=6)
    # A window's bucket is this many times its reach (look-back plus look-ahead).
    bucket_factor: int = 4
    # Time bucket of windows that span days: totals are carried from bucket to bucket.
    carried_bucket: timedelta = timedelta(hours=1)
    # Risk level cut-offs on the 0-100 score, highest first.
    risk_levels: tuple = (("Critical", 30.0), ("High", 10.0), ("Medium", 5.0))
