"""The calendar quarter that an analysis covers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True, order=True)
class Quarter:
    """A calendar quarter, identified by `year` and `number` (1 to 4)."""

    year: int
    number: int

    def __post_init__(self) -> None:
        if self.number not in (1, 2, 3, 4):
            raise ValueError(f"Quarters are numbered 1 to 4, not {self.number!r}")

    @classmethod
    def parse(cls, label: str) -> Quarter:
        """Parse a label such as 2019-Q1."""
        match = re.fullmatch(r"(\d{4})-Q(\d)", label)
        if not match:
            raise ValueError(f"Expected a quarter such as 2019-Q1, not {label!r}")
        return cls(int(match[1]), int(match[2]))

    @property
    def start(self) -> date:
        """The first day of the quarter."""
        return date(self.year, 3 * self.number - 2, 1)

    @property
    def end(self) -> date:
        """The exclusive end date, which is the first day of the next quarter."""
        return date(self.year + self.number // 4, 3 * self.number % 12 + 1, 1)

    def __str__(self) -> str:
        return f"{self.year}-Q{self.number}"


DEFAULT_QUARTER = Quarter(2019, 1)
