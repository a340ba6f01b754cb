"""Tests for the shared directory and for versioned tables that stay readable during writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from legwork.sources.storage import new_workspace, shared_folder
from legwork.sources.versioned import BucketedTable, VersionedTable
from tests.support import rows, make_dataframe


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspaces_are_unique_paths_under_checkpoint_dir():
    session = create_mock_session("yarn", "hdfs:///shared/")
    first, second = (new_workspace(session, "trial") for _ in range(2))
    assert first.startswith("hdfs:///shared/legwork-trial-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    session = create_mock_session("local[2]", None)
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(2), 1)

    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "stopped").isNull()), 2
        )
    # Simulate the partial output left by a killed job.
    Path(table.path(2)).mkdir(exist_ok=True)
    Path(table.path(2), "part-0.parquet").write_text("half a file")
    assert rows(table.read()) == [(0,), (1,)]

    table.commit(spark.range(3), 2)
    table.commit(spark.range(50), 2)
    assert (table.versions(), table.read().count()) == ([1, 2], 3)


def test_reader_sees_versions_committed_by_another_instance(spark, tmp_path):
    writer, reader = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    versions = [0, 9, 10, 199, 201901]
    for count, version in enumerate(versions, start=1):
        writer.commit(spark.range(1), version)
        assert reader.versions() == versions[:count]


def create_bucketed_table(spark, table_dir) -> BucketedTable:
    return BucketedTable(spark, str(table_dir), F.coalesce(F.ascii("key"), F.lit(0)))


def create_key_value_df(spark, *records):
    return make_dataframe(spark, list(records), "key string, value int")


def test_upsert_replaces_all_rows_per_key_and_is_idempotent(spark, tmp_path):
    batches = [
        [],
        [("a", 1), ("a", 1), ("ab", 1), ("b", 1), ("b", 2), (None, 1)],
        [("b", 4), ("b", 5), ("ab", 4), ("c", 4), (None, 4)],
        [],
    ]
    expected = []
    for version, batch in enumerate(batches):
        table = create_bucketed_table(spark, tmp_path)
        table.upsert(create_key_value_df(spark, *batch), ["key"], version)
        table.upsert(create_key_value_df(spark, ("a", 99)), ["key"], version)
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert sorted(rows(table.read()), key=str) == sorted(expected, key=str)

    table.replace([ord("a"), ord("b")], create_key_value_df(spark, ("b", 7)), version=9)
    assert rows(table.read()) == [(None, 4), ("b", 7), ("c", 4)]
    assert table.changed_since(3) == {ord("a"), ord("b")}


def test_expires_only_old_versions_from_current_run(spark, tmp_path):
    create_bucketed_table(spark, tmp_path).replace(
        (), create_key_value_df(spark, ("a", 0)), 0
    )
    # Remove the run marker so the first version appears to come from an earlier run.
    next(tmp_path.glob("v*/_run-*")).unlink()
    table = create_bucketed_table(spark, tmp_path)
    table.replace((), create_key_value_df(spark, ("a", 1), ("b", 1)), 1)
    unbucketed_table = VersionedTable(
        spark, str(tmp_path / "whole"), keep_history=False
    )
    for version in range(2, 6):
        create_bucketed_table(spark, tmp_path).replace(
            (), create_key_value_df(spark, ("a", version)), version
        )
        unbucketed_table.commit(spark.range(1), version)

    assert unbucketed_table.versions() == [4, 5]
    retained = [
        (int(path.parent.name[1:]), path.name)
        for path in sorted(tmp_path.glob("v*/bucket=*"))
    ]
    assert retained == [
        (0, "bucket=97"),
        (1, "bucket=98"),
        (4, "bucket=97"),
        (5, "bucket=97"),
    ]
    assert len(list(tmp_path.glob("v*"))) == 4
    assert rows(table.read()) == [("a", 5), ("b", 1)]
