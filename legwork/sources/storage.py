"""Path, workspace and checkpoint utilities for the file system shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def join_path(directory: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def text_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a lazy line iterator over a plain or compressed file. Meant for the first few lines."""
    jvm, (fs, hadoop_path) = spark._jvm, _resolve_hadoop_path(spark, path)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(decompressed, "UTF-8")
        )
        yield iter(reader.readLine, None)
    finally:
        stream.close()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    return [
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    ]


def contains_only(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether all direct children of a directory match a glob pattern (True if empty)."""
    return len(_glob_status(spark, directory, "*")) == len(
        _glob_status(spark, directory, pattern)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    If none is configured, only local mode falls back to a temporary directory, because on a
    cluster it would not be visible to every executor.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="legwork-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return join_path(shared_folder(spark), f"legwork-{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a workspace under the shared directory and delete it on exit."""
    workspace = new_workspace(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, workspace)
    fs.mkdirs(hadoop_path)
    try:
        yield workspace
    finally:
        remove_own_folder(spark, workspace)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def discarding_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete this context's `checkpoint_table` output on exit. Meant for frequently run jobs."""
    with temporary_workspace(spark, "scratch") as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame once in the shared directory, so it survives executor loss."""
    spark = df.sparkSession
    if scratch_dir := _scratch_folder.get():
        path = join_path(scratch_dir, uuid.uuid4().hex)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(directory))
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(escaped_dir, pattern))
    return fs.globStatus(hadoop_path) or ()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
