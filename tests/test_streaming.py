"""Streaming results do not depend on batch boundaries, arrival order or restarts."""

import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from legwork.cli import main
from legwork.plans import sql
from legwork.sources.storage import glob_paths
from legwork.sources.versioned import IDS_PER_BUCKET
from legwork.streaming.episodes import DisruptionEpisodes
from legwork.streaming.flights import (
    DailyRouteKpis,
    FlightIngest,
    LatestRevisions,
    QualityMonitor,
)
from legwork.streaming.routes import RouteLeaderboards, TicketRevenue
from tests.awkward import write_edge_case_tables
from tests.support import (
    assert_tables_equal,
    append_raw_file,
    leg,
    revision,
    rows,
    run_sql,
    ticket,
    unreadable,
    parse_utc,
)

SQL_STATEMENT_BY_JOB = {
    FlightIngest: "flights_engineered",
    DailyRouteKpis: "stream_daily_route_kpis",
    QualityMonitor: "stream_quality_monitor",
    LatestRevisions: "stream_revision_upsert",
    TicketRevenue: "stream_ticket_revenue",
    RouteLeaderboards: "stream_route_leaderboards",
    DisruptionEpisodes: "stream_disruption_episodes",
}


def restart_job(job_type, spark, tmp_path):
    """Start a new job instance from any existing checkpoint and process all available files."""
    job = job_type(spark, str(tmp_path / "job"))
    return job.drain(*job.streams(str(tmp_path / "data")))


def remove_last_batch_commit(tmp_path):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = tmp_path / "job" / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type", SQL_STATEMENT_BY_JOB, ids=lambda job_type: job_type.__name__
)
def test_out_of_order_batches_with_replay_match_batch_query(spark, tmp_path, job_type):
    write_edge_case_tables(tmp_path / "all", seed=1)
    for batch_index in range(2):
        for source in job_type.sources:
            table = pq.read_table(tmp_path / "all" / f"{source}.parquet")
            shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
            append_raw_file(
                tmp_path / "data", source, table.take(shuffled_indices[batch_index::2])
            )
        result_df = restart_job(job_type, spark, tmp_path)
        remove_last_batch_commit(tmp_path)
    assert_tables_equal(
        result_df,
        run_sql(sql.build_statement(SQL_STATEMENT_BY_JOB[job_type]), tmp_path / "all"),
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    append_raw_file(tmp_path / "data", "flights", [leg()])
    restart_job(FlightIngest, spark, tmp_path)
    old_mtime = parse_utc("2019-01-16").timestamp()
    os.utime(
        append_raw_file(tmp_path / "data", "flights", [leg()]), (old_mtime, old_mtime)
    )
    assert restart_job(FlightIngest, spark, tmp_path).count() == 2


def test_ticket_update_retracts_previous_version_after_failed_batch(
    spark, tmp_path, monkeypatch
):
    append_raw_file(
        tmp_path / "data", "tickets", [ticket(itin_fare="1e300"), ticket(itin_id=2)]
    )
    assert rows(restart_job(TicketRevenue, spark, tmp_path)) == [("AAA-BBB", 2, 1e300)]

    def fail_refresh(job, batch_id):
        raise InterruptedError

    rerouted_ticket = ticket("CCC", "DDD", received_at=parse_utc("2019-02-01"))
    append_raw_file(tmp_path / "data", "tickets", [rerouted_ticket, ticket(itin_id=2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TicketRevenue, "_refresh", fail_refresh)
        restart_job(TicketRevenue, spark, tmp_path)
    revenue_df = restart_job(TicketRevenue, spark, tmp_path)
    assert rows(revenue_df) == [("AAA-BBB", 1, 100), ("CCC-DDD", 1, 100)]

    one_way_ticket = rerouted_ticket | {
        "roundtrip": "0",
        "received_at": parse_utc("2019-02-02"),
    }
    append_raw_file(
        tmp_path / "data",
        "tickets",
        [one_way_ticket, ticket(itin_id=3, itin_fare="0.1"), ticket()],
    )
    assert rows(restart_job(TicketRevenue, spark, tmp_path)) == [("AAA-BBB", 2, 100.1)]


def test_late_event_merges_two_episodes_and_preserves_others(spark, tmp_path):
    def make_cancelled_leg(leg_id, dep_time, origin="AAA"):
        return leg(origin, leg_id=leg_id, crs_dep_time=dep_time, cancelled="1")

    def make_timestamp(hour, minute=0):
        return datetime(2019, 1, 15, hour, minute)

    initial_legs = [
        make_cancelled_leg(n, dep_time)
        for n, dep_time in enumerate(["0400", "0600", "1000", "1201"])
    ]
    append_raw_file(
        tmp_path / "data",
        "flights",
        [*initial_legs, make_cancelled_leg(8, "0800", origin="CCC")],
    )
    assert restart_job(DisruptionEpisodes, spark, tmp_path).count() == 4

    append_raw_file(
        tmp_path / "data",
        "flights",
        [make_cancelled_leg(0, "0800"), make_cancelled_leg(9, "0800")],
    )
    assert rows(restart_job(DisruptionEpisodes, spark, tmp_path)) == [
        ("AAA", make_timestamp(4), make_timestamp(10), 4),
        ("AAA", make_timestamp(12, 1), make_timestamp(12, 1), 1),
        ("CCC", make_timestamp(8), make_timestamp(8), 1),
    ]


def test_long_running_job_resumes_from_cli_checkpoint(spark, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    append_raw_file(data_dir, "flights", [leg()] * 9 + [leg(fl_date="soon")])
    assert main(["stream", "quality", str(data_dir), str(job_dir)], spark) == 0
    job = QualityMonitor(spark, str(job_dir))
    assert rows(job.read(), "row_count", "failing_rows", "alert") == [(10, 1, False)]

    append_raw_file(data_dir, "flights", [leg(None, cancelled="2")])
    query = job.start(*job.streams(str(data_dir)), every="1 second")
    try:
        query.processAllAvailable()
        assert rows(job.read(), "row_count", "failing_rows", "alert") == [(11, 2, True)]
    finally:
        query.stop()


def run_batch_query(job_type, data_dir):
    for table_name in ("flights", "flight_revisions"):
        append_raw_file(data_dir, table_name, [])
    return run_sql(sql.build_statement(SQL_STATEMENT_BY_JOB[job_type]), data_dir)


def build_revision_in_bucket(job_type, bucket: int, fresh: bool = False) -> dict:
    if job_type is DisruptionEpisodes:
        return leg(leg_id=int(fresh), fl_date=f"2019-0{bucket + 1}-15", cancelled="1")
    key = bucket * IDS_PER_BUCKET
    day = f"2019-03-0{1 + fresh}"
    if job_type is TicketRevenue:
        return ticket(
            itin_id=key, itin_fare=str(100 + fresh), received_at=parse_utc(day)
        )
    return revision(key + fresh, key, "upsert", day)


@pytest.mark.parametrize(
    "job_type", [TicketRevenue, LatestRevisions, DisruptionEpisodes]
)
def test_batch_skips_unaffected_buckets_and_cleans_up_scratch_files(
    spark, tmp_path, job_type, private_scratch
):
    def list_scratch_paths() -> list[str]:
        return sorted(glob_paths(spark, private_scratch, "*"))

    data_dir, (source,) = tmp_path / "data", job_type.sources
    append_raw_file(
        data_dir,
        source,
        [build_revision_in_bucket(job_type, bucket) for bucket in (0, 1)],
    )
    restart_job(job_type, spark, tmp_path)
    unaffected_bucket = min(
        path.name for path in tmp_path.glob("job/aggregates/v*/bucket=*")
    )
    scratch_before = list_scratch_paths()

    append_raw_file(
        data_dir, source, [build_revision_in_bucket(job_type, 1, fresh=True)]
    )
    # The grand totals need only the per-route subtotals from unaffected buckets.
    files = tmp_path.glob(f"job/*/v*/{unaffected_bucket}/part-*")
    with unreadable(file for file in files if "subtotals" not in file.parts):
        result_df = restart_job(job_type, spark, tmp_path)

    assert not list(tmp_path.glob(f"job/*/v*1/{unaffected_bucket}"))
    assert list_scratch_paths() == scratch_before
    assert "RocksDB" in (tmp_path / "job" / "progress" / "offsets" / "1").read_text()
    assert_tables_equal(result_df, run_batch_query(job_type, data_dir))


def test_multi_day_episode_extends_across_midnight(spark, tmp_path):
    def make_cancelled_leg(day, hour, origin="AAA"):
        schedule = {"fl_date": f"2019-01-{day:02d}", "crs_dep_time": f"{hour:02d}00"}
        return leg(origin, leg_id=hour, cancelled="1", **schedule)

    episode_legs = [
        make_cancelled_leg(day, hour)
        for day in (10, 11, 12)
        for hour in range(1, 24, 2)
    ]
    unrelated_legs = [
        make_cancelled_leg(day, hour, "CCC")
        for day in range(8, 16)
        for hour in (0, 12, 23)
    ]
    for batch in (
        [*episode_legs, *unrelated_legs, make_cancelled_leg(9, 20)],
        [make_cancelled_leg(13, 0)],
    ):
        append_raw_file(tmp_path / "data", "flights", batch)
        result_df = restart_job(DisruptionEpisodes, spark, tmp_path)
    assert_tables_equal(
        result_df, run_batch_query(DisruptionEpisodes, tmp_path / "data")
    )
