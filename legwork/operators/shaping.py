"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tables(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables with matching columns, prepending a column with the source table name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def preview(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows, sorting by all columns to make the result deterministic."""
    return df.orderBy(*range(1, len(df.columns) + 1)).limit(limit)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns and block predicate pushdown on them.

    With a plain projection, Spark would push a later filter down and re-evaluate the expression for
    each reference to the column. It cannot push the filter past the single-row generator used here.
    The added or replaced columns come last in the result.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*df.drop(*columns).columns, F.inline(F.array(struct_col)))


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys` across all shuffle partitions before exploding rows.

    Adaptive query execution would otherwise size partitions for the small input rather than the
    expanded output.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, *keys)
