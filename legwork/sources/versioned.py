"""Versioned Parquet tables that stay readable during writes.

Each write goes to a new version folder and is committed only once that folder has a success marker.
A job that fails midway therefore leaves the previous version intact, and a replayed write is
detected by its version number. Concurrent writers are not supported.

A Spark application tags the versions it writes with its ID and deletes them once they have been
superseded twice, giving readers one commit to finish. Versions from other runs are never deleted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.sources.storage import (
    glob_paths,
    join_path,
    remove_own_folder,
    temporary_workspace,
    touch,
)

COMPLETE_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# IDs are bucketed in contiguous ranges of this size. Bucket numbers wrap around at MAX_BUCKETS.
IDS_PER_BUCKET = 2**22
MAX_BUCKETS = 2**14


class VersionedTable:
    """A table stored as full snapshots, with one folder per version."""

    def __init__(self, spark: SparkSession, folder: str, keep_history: bool = True):
        self.spark = spark
        self.folder = folder
        self._keep_history = keep_history
        self._schema: StructType | None = None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._marked(COMPLETE_MARKER)

    def own_versions(self) -> list[int]:
        """Return the versions tagged as written by this Spark application."""
        return self._marked(self._signature())

    def sign(self, version: int) -> None:
        """Tag a version as written by this Spark application."""
        touch(self.spark, join_path(self.path(version), self._signature()))

    def latest(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(self.versions(), default=None)

    def holds(self, version: int) -> bool:
        """Return whether `version` has already been applied. Version numbers must increase."""
        latest = self.latest()
        return latest is not None and version <= latest

    def path(self, version: int) -> str:
        """Return a version's folder, which contains plain Parquet that any engine can read."""
        return join_path(self.folder, f"v{version:010d}")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version`, unless that version has already been applied."""
        if self.holds(version):
            return
        df.write.mode("overwrite").option(_SUCCESS_MARKER_SETTING, True).parquet(
            self.path(version)
        )
        self._schema = df.schema
        if not self._keep_history:
            self.sign(version)
            for expired_version in set(self.versions()[:-2]).intersection(
                self.own_versions()
            ):
                remove_own_folder(self.spark, self.path(expired_version))

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions, defaulting to the latest."""
        versions = versions or self.versions()[-1:]
        if not versions:
            raise FileNotFoundError(f"No complete version is stored in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self.path, versions))

    def _signature(self) -> str:
        return f"_run-{self.spark.sparkContext.applicationId}"

    def _marked(self, marker: str) -> list[int]:
        paths = glob_paths(self.spark, self.folder, f"v[0-9]*/{marker}")
        return sorted(int(re.search(r"/v(\d+)/[^/]+$", path)[1]) for path in paths)


def id_bucket(column: str) -> Column:
    """Bucket IDs by range. IDs increase over time, so a batch of new rows touches few buckets."""
    return F.expr(f"pmod(coalesce({column}, 0) div {IDS_PER_BUCKET}, {MAX_BUCKETS})")


class BucketedTable:
    """A table partitioned by bucket number, where each commit rewrites only the affected buckets.

    The `bucket` expression assigns each row to a bucket and must not be null. Each bucket is read
    from the latest version that contains it, so a read is a plain scan.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket: Column):
        self.spark = spark
        self.bucket = bucket.cast("long")
        self._versions = VersionedTable(spark, folder)
        # An empty table that preserves the schema when no bucket has any rows.
        self._columns = VersionedTable(spark, join_path(folder, "columns"))

    def latest(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return self._versions.latest()

    def holds(self, version: int) -> bool:
        """Return whether `version` has already been applied. Version numbers must increase."""
        return self._versions.holds(version)

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct buckets that the rows of `df` belong to."""
        return {bucket for (bucket,) in df.select(self.bucket).distinct().collect()}

    def changed_since(self, version: int | None) -> set[int]:
        """Return the buckets written after `version`, or all buckets if it is None."""
        bucket_versions = self._copies()
        return {
            bucket
            for bucket in bucket_versions
            if version is None or bucket_versions[bucket][-1] > version
        }

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets, as of the latest commit."""
        empty_df = self._columns.read()
        bucket_versions = self._copies()
        selected = (
            bucket_versions.keys()
            if buckets is None
            else bucket_versions.keys() & set(buckets)
        )
        paths = [
            self._path(bucket_versions[bucket][-1], bucket)
            for bucket in sorted(selected)
        ]
        return (
            self.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def replace(self, buckets: Iterable[int], df: DataFrame, version: int) -> None:
        """Overwrite the buckets present in `df` and truncate any others listed in `buckets`."""
        if self.holds(version):
            return
        self._columns.commit(df.limit(0), 0)
        bucketed = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        writer = (
            bucketed.write.mode("overwrite")
            .option(_SUCCESS_MARKER_SETTING, False)
            .partitionBy("bucket")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._versions.path(version)
        )
        for bucket in buckets:
            touch(self.spark, join_path(self._path(version, bucket), "_REPLACED"))
        touch(self.spark, join_path(self._versions.path(version), COMPLETE_MARKER))
        self._versions.sign(version)
        self._expire(version)

    def upsert(self, df: DataFrame, keys: Sequence[str], version: int) -> None:
        """Upsert `df` into a table with one row per key. A key's bucket must never change."""
        if self.holds(version):
            return
        with temporary_workspace(self.spark, "upsert") as folder:
            # Materialize the input: it is used three times, and a micro-batch must be computed only once.
            df.write.parquet(path := join_path(folder, "rows"))
            updates = self.spark.read.schema(df.schema).parquet(path)
            if self.latest() is not None:
                existing = self.read(self.buckets_of(updates))
                join_condition = [
                    existing[key].eqNullSafe(updates[key]) for key in keys
                ]
                # Both sides are plain scans of known size, so Spark broadcasts a small key set.
                updates = existing.join(
                    updates, join_condition, "left_anti"
                ).unionByName(updates)
            self.replace((), updates, version)

    def _path(self, version: int, bucket: int) -> str:
        return join_path(self._versions.path(version), f"bucket={bucket}")

    def _copies(self) -> dict[int, list[int]]:
        """Map each bucket to the committed versions that contain it, oldest first."""
        committed = set(self._versions.versions())
        bucket_versions = defaultdict(list)
        for folder in sorted(
            glob_paths(self.spark, self._versions.folder, "v[0-9]*/bucket=*")
        ):
            version, bucket = map(
                int, re.search(r"/v(\d+)/bucket=(-?\d+)$", folder).groups()
            )
            if version in committed:
                bucket_versions[bucket].append(version)
        return bucket_versions

    def _expire(self, latest_version: int) -> None:
        own_versions = set(self._versions.own_versions())
        retained_versions = {latest_version}
        for bucket, versions in self._copies().items():
            retained_versions.update(versions[-2:])
            for expired_version in own_versions.intersection(versions[:-2]):
                remove_own_folder(self.spark, self._path(expired_version, bucket))
        for empty_version in own_versions - retained_versions:
            remove_own_folder(self.spark, self._versions.path(empty_version))
