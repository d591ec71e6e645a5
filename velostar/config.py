"""Build parameters shared by every dataset of the mart."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Ordered condition rules: the first rule whose column contains one of the
# lower-case words wins; rows matching no rule get DEFAULT_CONDITION.
CONDITION_RULES: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = (
    ("Rain", (("weather_main", "rain"), ("weather_desc", "rain"), ("weather_desc", "drizzle"))),
    ("Snow", (("weather_main", "snow"), ("weather_desc", "snow"))),
    ("Clouds", (("weather_main", "cloud"), ("weather_desc", "cloud"))),
)
DEFAULT_CONDITION = "Clear"

# Business key of the unknown member of the city and weather dimensions, and
# the text hashed for the unknown station and rider type.
UNKNOWN_ID = -1
UNKNOWN_TEXT = "UNKNOWN"


@dataclass(frozen=True)
class MartConfig:
    """Parameters of one mart build.

    ``zone`` is the local time zone of the audit columns. The calendar covers
    ``calendar_start`` to ``calendar_end`` inclusive, and the fiscal year starts
    on the first day of ``fiscal_start_month`` and is named for the calendar
    year it ends in. Dimensions with at most ``max_broadcast_rows`` rows are
    broadcast to the fact scans; larger ones are joined by shuffle.
    """

    zone: str = "Pacific/Auckland"
    calendar_start: date = date(1990, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    fiscal_start_month: int = 4
    max_broadcast_rows: int = 2_000_000
    condition_rules: tuple = field(default=CONDITION_RULES)
    default_condition: str = DEFAULT_CONDITION

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must be between 1 and 12")
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar_end is before calendar_start")


DEFAULT_CONFIG = MartConfig()
