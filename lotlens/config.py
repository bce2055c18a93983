"""One frozen configuration for an attribution run.

Everything that varies between auction houses or reporting years lives here, so
running another house or another year is a configuration change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Period:
    """Half-open UTC time range ``[start, end)`` given as ISO date strings."""

    start: str
    end: str


#: The digits that end the part of a URL before its first question mark.
TRAILING_DIGITS = r"^[^?]*?([0-9]+)(?:\?|\z)"
#: The digits straight after the last ``/lot/``, whatever follows.
AFTER_LOT = r"(?s)^.*/lot/(?!.*/lot/)([0-9]+)"


@dataclass(frozen=True)
class UrlFormats:
    """Where page URLs hold the lot id, as patterns with the digits in group 1: one for most programmes, and their own for some."""

    default: str = TRAILING_DIGITS
    own: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class RunConfig:
    # The analysed house: its tracking programme (text) and back-office house id.
    program_id: str = "4410"
    house_id: int = 4410
    # Channel labels: the focal channel being valued, the rest, and the label
    # reported for rows whose channel is unknown.
    focal_source: str = "aggregator"
    other_source: str = "other"
    uncertain_label: str = "uncertain"
    total_label: str = "Total"
    # Tracked bids start a month early: lots settle by auction end date, so
    # December bids can belong to January auctions.
    bid_period: Period = Period("2024-12-01", "2026-01-01")
    # Clicks, registrations and auction end dates.
    report_period: Period = Period("2025-01-01", "2026-01-01")
    # Each catalogue store covers its own stretch of listing creation times.
    archive_period: Period = Period("2024-12-01", "2025-06-01")
    live_period: Period = Period("2025-06-01", "2026-01-01")
    # Months shown in the funnel, inclusive, minus excluded months.
    first_report_month: str = "2025-01"
    last_report_month: str = "2025-12"
    excluded_months: tuple[str, ...] = ("2025-06", "2025-07")
    # Strict match window between tracked and ledger bid times, in seconds.
    tolerance_s: int = 1
    # House commission rate applied to the hammer of winning rows.
    fee_rate: str = "0.015"
    # Price tier cut points (shares of lots at or below the threshold).
    tier_cuts: tuple[float, float] = (0.5, 0.8)
    # Constants given to sold lots that the tracker never saw.
    default_currency: str = "SEK"
    # Number of salt buckets used to spread a hot grouping key.
    salt_buckets: int = 32
    # Several houses in one run: (programme, house id) pairs. Empty means the one
    # house above. With several houses every per-house grouping also keys on
    # the ``scope_house`` column.
    houses: tuple[tuple[str, int], ...] = ()

    # URL formats when lots of all houses are looked up.
    url_formats: UrlFormats = UrlFormats(AFTER_LOT, (("4410", TRAILING_DIGITS),))

    @property
    def scope(self) -> list[str]:
        return ["scope_house"] if self.houses else []

    def for_house(self, program_id: str, house_id: int) -> "RunConfig":
        return replace(self, program_id=program_id, house_id=house_id)


DEFAULT = RunConfig()
