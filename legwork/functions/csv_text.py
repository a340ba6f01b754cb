"""Parse a string column containing whole CSV files into records and fields.

Spark's CSV reader assumes all files share a header and does not expose per-record field counts.
These expressions address both limitations inside the JVM. The regexes use possessive quantifiers,
so they run in linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_PLAIN}"
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Allow text after a closing quote only on the same line as the opening quote. On a later line, the
# quote more likely opens another value, and the records in between would be merged into one field.
_VALID_FIELD = rf'(?>{_QUOTED}(?=,|\z)|(?:"(?:[^"\n]++|"")*+"|(?!")){_PLAIN})'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into records, header first, skipping empty lines and any byte order mark."""
    records = F.regexp_extract_all(F.coalesce(csv_text, F.lit("")), F.lit(_RECORD))
    return F.array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unterminated quoted field. Quotes inside an unquoted value are allowed."""
    return record.contains('"') & ~record.rlike(_VALID_RECORD)


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
