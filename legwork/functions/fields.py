"""Parse raw string fields into codes, numbers, flags and dates.

Each parser takes a string column name and returns an expression that never raises: invalid input
becomes null or the documented default. Parsers are written in SQL because a wide table needs dozens
of them, and sending one string to the JVM is much faster than building a tree of Column calls.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null sentinels used by source systems. Matching is exact, including case and whitespace.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for a missing airport, carrier or aircraft code.
MISSING_CODE = "NAN"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_CHARACTERS = "0123456789.-+eE \t"
_LONG_NUMBER = r"\A[ \t]*[+-]?\d{16,}(?:\.\d*)?[ \t]*\z"


@dataclass(frozen=True)
class DateFormat:
    """A date format: a full-match regex and a replacement template that yields year-month-day.

    `as_iso` is None if the input is already in that order.
    """

    pattern: str
    as_iso: str | None = None


ISO_DATE = DateFormat(r"(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d:\d\d:\d\d)?")
SLASH_DATE = DateFormat(r"(\d\d?)/(\d\d?)/(\d\d)", as_iso="20$3-$1-$2")


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, compared case-insensitively."""
    counts: Counter[str] = Counter()
    unique_names = []
    for name in names:
        counts[name.lower()] += 1
        unique_names.append(
            name if counts[name.lower()] == 1 else f"{name}_{counts[name.lower()]}"
        )
    return unique_names


def literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text(name: str) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return F.expr(f"IF({_is_missing_marker(name)}, NULL, {quoted(name)})")


def strip(value: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def code(name: str, missing_code: str | None = MISSING_CODE) -> Column:
    """Trim and uppercase a code, falling back to `missing_code` if it is missing."""
    raw = quoted(name)
    # Nearly all codes start and end in printable ASCII, and testing that is cheaper than stripping.
    is_trimmed = " AND ".join(
        f"{end} >= '!' AND {end} < '~'" for end in (raw, f"substr({raw}, -1)")
    )
    trimmed = (
        f"CASE WHEN {_is_missing_marker(name)} THEN NULL WHEN {is_trimmed} THEN {raw} "
        f"ELSE btrim({raw}, {literal(WHITE_SPACE)}) END"
    )
    fallback = "NULL" if missing_code is None else literal(missing_code)
    return F.expr(f"coalesce(upper({trimmed}), {fallback})")


def number(name: str) -> Column:
    """Parse a finite decimal such as `-3`, `.5` or `1.1e3` as a double; null if malformed."""
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return _isolate_codegen(f"nanvl({_parse_double_sql(name)} % double('inf'), NULL)")


def equals_number(name: str, expected: int) -> Column:
    """Check whether the string is numerically equal to `expected`; null if non-numeric."""
    return F.expr(
        f"{quoted(name)} = '{expected}' OR {_parse_double_sql(name)} = {expected}"
    )


def whole_number(name: str) -> Column:
    """Parse an integral value such as `2019.0` as a bigint; null on 64-bit overflow."""
    return _isolate_codegen(
        f"IF({_parse_double_sql(name)} % 1 = 0, {_parse_integer_sql(name)}, NULL)"
    )


def indicator(name: str) -> Column:
    """Truncate a number toward zero without clipping; 0 if non-numeric or on 64-bit overflow."""
    return F.expr(f"coalesce({_parse_integer_sql(name)}, 0)")


def flag(name: str) -> Column:
    """Return 1 for a finite number of at least 1, otherwise 0."""
    value = _parse_double_sql(name)
    return F.expr(
        f"IF({quoted(name)} != '0' AND {value} >= 1 AND {value} < double('inf'), 1, 0)"
    )


def boolean(name: str) -> Column:
    """Parse numeric 0/1 or case-insensitive true/false as a boolean."""
    from_text = (
        f"CASE lower({quoted(name)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    return F.expr(
        f"CASE {_parse_double_sql(name)} WHEN 0 THEN false WHEN 1 THEN true ELSE {from_text} END"
    )


def date_time(name: str, formats: Sequence[DateFormat] = (ISO_DATE,)) -> Column:
    """Parse a date as TIMESTAMP_NTZ using the first matching format; null if invalid."""
    raw = quoted(name)
    branches = []
    for fmt in formats:
        pattern = literal(rf"\A(?:{fmt.pattern})\z")
        iso = (
            f"regexp_replace({raw}, {pattern}, {literal(fmt.as_iso)})"
            if fmt.as_iso
            else raw
        )
        branches.append(
            f"WHEN {raw} RLIKE {pattern} THEN try_cast({iso} AS TIMESTAMP_NTZ)"
        )
    return F.expr(f"CASE {' '.join(branches)} END")


def format_decimal(name: str) -> Column:
    """Format a finite double as its shortest string with a decimal point, e.g. 85.0 or -0.0001."""
    value = quoted(name)
    # Before Java 19, some doubles are printed with more digits than are needed to round-trip.
    sci_15, sci_16, sci_17 = (
        f"format_string('%.{n}e', abs({value}))" for n in (14, 15, 16)
    )
    scientific = (
        f"CASE abs({value}) WHEN double({sci_15}) THEN {sci_15} "
        f"WHEN double({sci_16}) THEN {sci_16} ELSE {sci_17} END"
    )
    digits = f"regexp_replace({scientific}, '[.]|0*e.*', '')"
    point_pos = f"(int(substring_index({scientific}, 'e', -1)) + 1)"
    integer_part = f"IF({point_pos} > 0, rpad({digits}, {point_pos}, '0'), '0')"
    fraction = (
        f"repeat('0', -{point_pos}) || substr({digits}, greatest({point_pos}, 0) + 1)"
    )
    sign = f"IF({value} < 0, '-', '')"
    return F.expr(
        f"concat({sign}, {integer_part}, '.', regexp_replace({fraction}, '^$', '0'))"
    )


def _isolate_codegen(value: str) -> Column:
    """Wrap a SQL expression so Spark evaluates it once, in a separate generated method.

    When inlined, a wide table's parsers produce a single method of over 8,000 bytes. The JVM does
    not JIT-compile methods that large, which makes cleaning several times slower.
    """
    parsed = F.expr(value)
    return F.coalesce(parsed, parsed)


def _is_missing_marker(name: str) -> str:
    return f"{quoted(name)} IN ({', '.join(map(literal, MISSING_MARKERS))})"


def _parse_double_sql(name: str) -> str:
    """Build SQL that parses a decimal string as a double, overflowing to infinity."""
    # The cast alone would also accept Java literals such as 1d, 0x1p3 and NaN.
    has_valid_chars = (
        f"trim(LEADING {literal(_NUMBER_CHARACTERS)} FROM {quoted(name)}) = ''"
    )
    return f"try_cast(IF({has_valid_chars}, {quoted(name)}, NULL) AS DOUBLE)"


def _parse_integer_sql(name: str) -> str:
    raw = quoted(name)
    # Casting through a double would lose precision for large integers.
    is_long = f"octet_length({raw}) > 15 AND {raw} RLIKE {literal(_LONG_NUMBER)}"
    exact = f"try_cast(substring_index({raw}, '.', 1) AS BIGINT)"
    return f"IF({is_long}, {exact}, try_cast({_parse_double_sql(name)} AS BIGINT))"
