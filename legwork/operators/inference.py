"""The type that fits a column of text, judged on all its values.

Each value is of one kind, and the kinds in a column add up as bits. That combines before a shuffle,
and the sum for several columns is the sum of their sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.functions.fields import quoted

_INTEGER, _FRACTION, _MISSING, _TRUTH, _TEXT = (1 << bit for bit in range(5))


def value_type_bit(name: str) -> Column:
    """The bit that stands for a value's kind. `bit_or` adds these up."""
    value = F.col(quoted(name))
    is_integer = ~value.rlike("[.eE]") & value.try_cast("bigint").isNotNull()
    # Up to 18 digits always fit a bigint, so the commonest kind of value needs no parsing.
    return (
        F.when(value.rlike(r"\A[0-9]{1,18}\z"), _INTEGER)
        .when(fields.text(name).isNull(), _MISSING)
        .when(
            fields.number(name).isNotNull(),
            F.when(is_integer, _INTEGER).otherwise(_FRACTION),
        )
        .when(F.lower(value).isin("true", "false"), _TRUTH)
        .otherwise(_TEXT)
    )


def resolve_column_type(kinds: Column) -> Column:
    """The type for a column with these kinds of values; string if it has no rows.

    A column of integers with gaps is double, as the dataframe tools of most senders would read it.
    """
    return (
        F.when(kinds == _INTEGER, "bigint")
        .when(kinds.bitwiseAND(_TRUTH | _TEXT) == 0, "double")
        .when(kinds == _TRUTH, "boolean")
        .otherwise("string")
    )


def infer_column_types(table: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The fitting type of some text columns, from one pass over the table."""
    if not columns:
        return {}
    types = table.agg(
        *(resolve_column_type(F.bit_or(value_type_bit(name))) for name in columns)
    ).first()
    return dict(zip(columns, types))
