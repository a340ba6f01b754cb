"""Route keys and row-level metrics derived from cleaned columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE

_THREE_LETTERS = "[A-Z]{3}"
_VALID_CODE = f"(?!{MISSING_CODE}){_THREE_LETTERS}"


def is_well_formed(code: Column | str) -> Column:
    """Check whether a code is exactly three letters A-Z. `MISSING_CODE` also matches."""
    return F.regexp_like(code, F.lit(rf"\A{_THREE_LETTERS}\z"))


def is_valid_airport_code(code: Column | str) -> Column:
    """Check whether an airport code is well formed and is not `MISSING_CODE`.

    There are fewer than 26^3 = 17,576 valid codes regardless of data volume, so a table with one
    row per valid code is safe to broadcast.
    """
    return F.regexp_like(code, F.lit(rf"\A{_VALID_CODE}\z"))


def round_trip_id(
    origin: Column | str = "origin", dest: Column | str = "dest"
) -> Column:
    """Build the undirected route key from the sorted codes, e.g. AAA-BBB; null if either is."""
    origin, dest = (
        F.col(code) if isinstance(code, str) else code for code in (origin, dest)
    )
    hyphen = F.lit("-")
    return F.when(origin <= dest, F.concat(origin, hyphen, dest)).otherwise(
        F.concat(dest, hyphen, origin)
    )


def leg_direction(
    origin: Column | str = "origin", dest: Column | str = "dest"
) -> Column:
    """Build the directed route key, e.g. BBB>AAA."""
    return F.concat(origin, F.lit(">"), dest)


def is_valid_route(route: Column | str = "round_trip_id") -> Column:
    """Check whether both route endpoints are valid airport codes."""
    return F.regexp_like(route, F.lit(rf"\A{_VALID_CODE}-{_VALID_CODE}\z"))


def split_route(route: Column | str = "round_trip_id") -> tuple[Column, Column]:
    """Split a valid route key into its two airport codes."""
    return F.substring(route, 1, 3), F.substring(route, 5, 3)


def on_time(delay: Column, threshold_min: float = 0) -> Column:
    """Check whether a delay is at most the threshold. A null delay is not on time."""
    return F.coalesce(delay <= threshold_min, F.lit(False))
