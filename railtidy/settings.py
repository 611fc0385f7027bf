"""User-configurable settings for a cleaning run: station matching rules and validation limits."""

from __future__ import annotations

import datetime
import hashlib
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from railtidy.functions.text import KeyRules
from railtidy.schema import STATION_KEY_RULES, STATION_THRESHOLD


@dataclass(frozen=True)
class ValidityLimits:
    """Inclusive validation limits. Delay causes may sum to slightly over 100% due to rounding."""

    first_date: datetime.date = datetime.date(2015, 1, 1)
    last_date: datetime.date = datetime.date(2026, 12, 31)
    max_cause_total: float = 105
    services: Sequence[str] = ("NATIONAL", "INTERNATIONAL")


@dataclass(frozen=True)
class Settings:
    """Cleaning settings. ``threshold`` is the minimum similarity score to merge two station keys."""

    threshold: int = STATION_THRESHOLD
    key_rules: KeyRules = STATION_KEY_RULES
    limits: ValidityLimits = ValidityLimits()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse ``threshold``, ``[key_rules]`` and ``[limits]``, using defaults for missing keys."""
        overrides = tomllib.loads(text)
        key_rules = replace(STATION_KEY_RULES, **overrides.pop("key_rules", {}))
        return cls(
            key_rules=key_rules,
            limits=ValidityLimits(**overrides.pop("limits", {})),
            **overrides,
        )

    @property
    def digest(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


DEFAULTS = Settings()
