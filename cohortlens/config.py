"""Parameters of the cohort report and of the overage monitor."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal


def add_months(day: date | datetime, months: int) -> date:
    """First day of the month ``months`` after (or before) ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return date(index // 12, index % 12 + 1, 1)


def as_datetime(value: date | datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def as_level(level: float | str | Decimal) -> Decimal:
    """Percentile level as an exact decimal, so ceil(level * n) has no float error."""
    exact = level if isinstance(level, Decimal) else Decimal(str(level))
    if not Decimal(0) < exact <= Decimal(1):
        raise ValueError(f"percentile level must lie in (0, 1], got {level}")
    return exact


@dataclass(frozen=True)
class CohortConfig:
    """What makes a user eligible and an order count.

    Status patterns are alternatives matched anywhere in the text, ignoring
    case. Anchoring an order is stricter than counting it as activity, so an
    activity order such as 'comped' can precede a user's first order.
    """

    merchant: str = "main"
    history_start: datetime = datetime(2017, 4, 1)
    end_date: date | None = None
    anchor_statuses: str = "succ|compl|conf"
    activity_statuses: str = "succ|comp|conf"
    conversion_statuses: str = "succ|conf|compl"
    bundle_domains: tuple[str, ...] = ("utilities", "recharge")
    bundle_statuses: tuple[str, ...] = ("success", "successful")
    bundle_minimum: int = 2
    profile_cohort_id: int = 510003


# The metrics the transaction feed may carry.
KNOWN_METRICS = ("GMV", "Discount", "Credits", "Cashback")


@dataclass(frozen=True)
class MonitorConfig:
    """Calibration and monitoring parameters of the hourly overage alerts."""

    as_of: datetime = datetime(2019, 2, 1)
    months: int = 2
    level: Decimal = Decimal("0.8")
    lateness: timedelta = timedelta(hours=1)
    metrics: tuple[str, ...] = field(default=KNOWN_METRICS)

    @property
    def calibration_start(self) -> datetime:
        first = add_months(self.as_of, -self.months)
        return as_datetime(first.replace(day=min(self.as_of.day, monthrange(first.year, first.month)[1])))
