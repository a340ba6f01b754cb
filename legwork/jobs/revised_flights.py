"""A stored flights table that applies carrier revisions as upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.revisions import DELETE, PRECEDENCE, get_latest_revisions
from legwork.operators.skew import skew_anti_join
from legwork.sources.storage import checkpoint_table, discarding_checkpoints
from legwork.sources.versioned import BucketedTable, id_bucket

_REVISION_TYPES = {
    "revision_id": "bigint",
    "revised_at": "timestamp",
    "change_kind": "string",
}


class RevisedFlights:
    """A table of raw flight reports, in which a revision replaces all reports for its leg.

    A merge reads and rewrites only the buckets of the legs that change. A deleted leg is kept as a
    tombstone, so that an older, late-arriving revision cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BucketedTable(spark, folder, id_bucket("leg_id"))

    def create(self, raw_flights: DataFrame) -> None:
        """Create the table from the original reports, unless it already exists."""
        null_revision_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in _REVISION_TYPES.items()
        }
        self._table.replace(
            (), raw_flights.withColumns(null_revision_columns), version=0
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Apply each leg's latest revision, unless the table already has it or a later one."""
        precedence = F.struct(*PRECEDENCE)
        with discarding_checkpoints(self._table.spark):
            latest_df = checkpoint_table(get_latest_revisions(revisions_df))
            stored_df = self._table.read(self._table.buckets_of(latest_df))
            revised_df = stored_df.where("revision_id IS NOT NULL")
            changes_df = checkpoint_table(
                latest_df.join(
                    revised_df.select("leg_id", precedence.alias("applied")),
                    "leg_id",
                    "left",
                )
                .where(F.isnull("applied") | (precedence > F.col("applied")))
                .select(*stored_df.columns)
            )
            if affected_buckets := self._table.buckets_of(changes_df):
                unchanged_df = skew_anti_join(
                    self._table.read(affected_buckets), changes_df, "leg_id"
                )
                self._table.replace(
                    affected_buckets,
                    unchanged_df.unionByName(changes_df),
                    self._table.latest() + 1,
                )

    def read(self) -> DataFrame:
        """Return the current raw reports, each with its `revision_id` (null if never revised)."""
        current_df = self._table.read().where(~F.col("change_kind").eqNullSafe(DELETE))
        return current_df.drop("revised_at", "change_kind")
