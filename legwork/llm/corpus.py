"""Corpus table reader and the text, word and document helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.sources.tables import raw_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from a data directory."""
    return spark.read.parquet(raw_path(data_dir, table_name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def words(text: Column) -> Column:
    """Tokenize text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression referenced in an array function's lambda for every
    element, which makes the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, as required by operators that relate documents by ID.

    Rows with a null ID cannot be referenced and are dropped. Rows that share an ID are versions of
    one document, and the one whose text sorts last is kept. Only the IDs are shuffled unless there
    are duplicates.
    """
    non_null_df = documents_df.where(F.col("doc_id").isNotNull())
    max_rows_per_id = (
        non_null_df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    )
    if not max_rows_per_id or max_rows_per_id == 1:
        return non_null_df
    max_text_row = F.max_by(F.struct("*"), sanitize_text()).alias("row")
    return non_null_df.groupBy("doc_id").agg(max_text_row).select("row.*")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace the text in the struct column `row`, flatten it, and recompute `n_chars` if present."""
    updated_df = df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in updated_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", F.length(sanitize_text()).cast("long"))
