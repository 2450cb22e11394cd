"""Configuration objects: table specs, sentinel rules and layer names."""

from __future__ import annotations

from dataclasses import dataclass, field

from stratal.functions.text import DNF, NA_TOKEN


@dataclass(frozen=True)
class SentinelRule:
    """Recode a column whose NULL or token values mean a known outcome.

    ``column`` is matched exactly (case-sensitive) against the source name,
    before names are lower-cased.
    """

    column: str
    label: str = DNF
    tokens: tuple[str, ...] = (NA_TOKEN,)


@dataclass(frozen=True)
class TableSpec:
    """A table registered for the silver layer.

    ``keys`` are the key column names; they are matched case-insensitively
    because silver names are lower-case.  An empty key list skips
    deduplication.
    """

    name: str
    keys: tuple[str, ...]
    sentinels: tuple[SentinelRule, ...] = ()

    @property
    def silver_keys(self) -> tuple[str, ...]:
        return tuple(k.lower() for k in self.keys)


@dataclass(frozen=True)
class Layers:
    """Namespace names of the four layers, plus the storage root they live under."""

    raw: str
    bronze: str
    silver: str
    gold: str
    root: str = field(default="")

    @classmethod
    def under(cls, root: str, token: str) -> "Layers":
        """Layer names suffixed with ``token``, stored below ``root``."""
        return cls(raw=f"raw_{token}", bronze=f"bronze_{token}",
                   silver=f"silver_{token}", gold=f"gold_{token}", root=root)

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}.db"

    def all(self) -> tuple[str, str, str, str]:
        return (self.raw, self.bronze, self.silver, self.gold)
