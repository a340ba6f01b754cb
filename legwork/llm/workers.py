"""Helpers for running functions over Arrow batches on the executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm.arrays import byte_offsets
from legwork.sources.storage import new_workspace, join_path, write_bytes

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Peak memory is a small multiple of this limit or of the
# longest single text, whichever is larger.
SLICE_BYTES = 2 * 2**20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF. Its first argument must be a string or binary array."""
    _ship_package(spark)

    def apply_in_slices(*columns):
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_row_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def iter_row_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` each. An oversized row gets its own slice."""
    offsets = byte_offsets(values)
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so `column` holds at most `max_bytes` in each, except for oversized rows."""
    for batch in batches:
        for row_slice in iter_row_slices(batch[column], max_bytes):
            yield batch[row_slice]


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package runs from an archive, spark-submit has already distributed it.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = join_path(new_workspace(spark, "code"), f"{package_dir.name}.zip")
    write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
