"""Business rules that can be configured per deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from dealscope.functions.sql import literal


@dataclass(frozen=True)
class Defaults:
    """Default values for missing CRM fields."""

    account_tier: int = 3
    number_of_employees: int = 0
    is_active: int = 1
    is_primary_contact: int = 0
    is_decision_maker: int = 0
    seniority_level: int = 2
    target_deals_per_year: int = 20
    discount_pct: float = 0.0
    is_renewal: int = 0
    is_open: int = 0
    is_negotiated: int = 0
    is_regression: int = 0
    is_outbound: int = 1
    days_since_deal_created: int = 0
    contract_duration_months: int = 12
    has_royalty_clause: int = 0
    number_of_revisions: int = 0
    win_rate: float = 0.0
    days_since_activity: int = 999
    never_active_on: date = date(1900, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all models.

    Attributes:
        as_of: Reference date used as today. The system clock is never read, so builds are reproducible.
        calendar_start: First date in the date dimension.
        calendar_end: Last date in the date dimension.
        last_training_year: Last fiscal year of closed deals in the training split. Later ones form the test split.
        lenient_matching: If false, three features keep their existing strict definitions: regions and
            deal types are encoded from their short codes only, and an agent's upper-cased division must
            match the deal's exactly. If true, matching is case-insensitive and also accepts full names.
    """

    as_of: date = date(2024, 12, 31)
    calendar_start: date = date(2015, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    last_training_year: int = 2022
    lenient_matching: bool = False
    defaults: Defaults = Defaults()

    @classmethod
    def from_json(cls, config: Mapping) -> Settings:
        """Create settings from a JSON object with ISO-formatted dates. Omitted keys keep their defaults."""
        return _apply_overrides(cls(), config)

    @property
    def today(self) -> str:
        """``as_of`` as a SQL literal."""
        return literal(self.as_of)

    def in_calendar(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` is within the date dimension's range."""
        return f"{date_expr} BETWEEN {literal(self.calendar_start)} AND {literal(self.calendar_end)}"


def _apply_overrides(
    base: Settings | Defaults, overrides: Mapping
) -> Settings | Defaults:
    changes = {}
    for name, value in overrides.items():
        if name not in vars(base):
            raise ValueError(f"no such setting: {name}")
        match getattr(base, name):
            case date():
                changes[name] = date.fromisoformat(value)
            case Defaults() as defaults:
                changes[name] = _apply_overrides(defaults, value)
            case _:
                changes[name] = value
    return replace(base, **changes)


DEFAULT_SETTINGS = Settings()
