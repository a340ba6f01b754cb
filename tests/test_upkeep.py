"""Tests that table maintenance batch jobs are idempotent and recover from interruptions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from legwork.cli import main
from legwork.jobs.backfill import QuarterlySummaries
from legwork.jobs.incremental import IncrementalSummary
from legwork.jobs.revised_flights import RevisedFlights
from legwork.period import Quarter
from legwork.sources.versioned import IDS_PER_BUCKET
from tests.support import (
    append_raw_file,
    leg,
    raw,
    revision,
    rows,
    ticket,
    unreadable,
    parse_utc,
)

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
METRIC_COLUMNS = ("completed_round_trips", "total_revenue")


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_rebuilding_or_resuming_a_quarter_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    days = ["2018-12-31", "2019-01-01", "2019-04-01", "3/2/19"]
    flights = raw(spark, "flights", [leg(fl_date=day) for day in days])
    tickets = raw(
        spark, "tickets", [ticket(), ticket(year="1e18"), ticket(quarter="11")]
    )
    summaries = QuarterlySummaries(spark, str(tmp_path))

    summaries.backfill(flights, tickets)
    expected = [(2018, 4, 1, None), (2019, 1, 1, 100), (2019, 2, 1, None)]
    assert rows(summaries.read(), "year", "quarter", *METRIC_COLUMNS) == expected
    mtimes_before = get_part_file_mtimes(tmp_path / "year=2018")

    # Simulate a failure after a quarter's files were written but before it was marked complete.
    (tmp_path / "year=2019" / "quarter=2" / "_SUCCESS").unlink()
    assert summaries.quarters() == [Quarter(2018, 4), Quarter(2019, 1)]
    summaries.backfill(flights, tickets)
    summaries.rebuild(Quarter(2019, 1), flights, tickets)
    assert rows(summaries.read(), "year", "quarter", *METRIC_COLUMNS) == expected

    summaries.rebuild(Quarter(2019, 2), flights.limit(0), tickets)
    assert rows(summaries.read(), "year", "quarter", *METRIC_COLUMNS) == expected[:2]
    assert get_part_file_mtimes(tmp_path / "year=2018") == mtimes_before


def test_incremental_merge_applies_each_load_once_without_earlier_inputs(
    spark, tmp_path
):
    def merge(load_month, legs, tickets, stop=False):
        failure_guard = F.assert_true(F.lit(not stop), "stopped").isNull()
        flights = raw(spark, "flights", legs).where(failure_guard)
        summary = IncrementalSummary(spark, str(tmp_path))
        summary.merge(load_month, flights, raw(spark, "tickets", tickets))
        return rows(summary.summary(), *METRIC_COLUMNS)

    assert merge(JANUARY, [], [ticket()]) == []
    assert merge(FEBRUARY, [leg()] * 3, []) == [(3, 100)]
    with pytest.raises(Exception, match="stopped"):
        merge(MARCH, [leg("BBB", "AAA")], [ticket()], stop=True)
    assert merge(FEBRUARY, [leg()] * 3, []) == [(3, 100)]
    assert merge(MARCH, [leg("BBB", "AAA")], [ticket()]) == [(1, 200)]
    with pytest.raises(ValueError, match="older"):
        merge(date(2018, 12, 1), [leg()], [])


def test_catch_up_resumes_from_first_missing_utc_month(spark, tmp_path):
    data_dir = tmp_path / "data"
    summary_dir = tmp_path / "summary"
    future_ticket = ticket(received_at=parse_utc("2999-01-01"))
    append_raw_file(data_dir, "tickets", [future_ticket])
    mtimes_before = {}
    for received_at in ("2019-01-31 23:59:59", "2019-02-01 00:00:00"):
        append_raw_file(data_dir, "flights", [leg(received_at=parse_utc(received_at))])
        assert main(["catch-up", str(data_dir), str(summary_dir)], spark) == 0
        assert mtimes_before.items() < get_part_file_mtimes(summary_dir).items()
        mtimes_before = get_part_file_mtimes(summary_dir)
    history = IncrementalSummary(spark, str(summary_dir)).history()
    assert rows(history, "load_month", "completed_round_trips") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]


def test_merge_applies_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    flights = RevisedFlights(spark, str(tmp_path))
    flights.create(raw(spark, "flights", [leg(leg_id=n) for n in (1, 1, 2, 3, 3)]))

    def merge(*revisions):
        flights.merge(raw(spark, "flight_revisions", list(revisions)))
        return rows(flights.read(), "leg_id", "arr_delay", "revision_id")

    newer_revisions = [
        revision(10, 1, "upsert", "2019-02-02", arr_delay="8"),
        revision(11, 1, "upsert", "2019-02-02", arr_delay=None),
        revision(12, 2, "delete", "2019-02-02"),
        revision(13, 3, "DELETE", "2019-02-02"),
        revision(14, 4, "upsert", "2019-02-02"),
    ]
    expected = [(1, None, 11), (3, "0", None), (3, "0", None), (4, "0", 14)]
    assert merge(*newer_revisions) == expected

    mtimes_before = get_part_file_mtimes(tmp_path)
    older_revisions = [
        revision(20, 1, "delete", "2019-02-01"),
        revision(21, 2, "upsert", "2019-02-01"),
    ]
    assert merge(*newer_revisions, *older_revisions) == expected
    assert get_part_file_mtimes(tmp_path) == mtimes_before

    def fail_before_commit(session, marker):
        raise InterruptedError

    reinsert = revision(22, 2, "upsert", "2019-02-03")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("legwork.sources.versioned.touch", fail_before_commit)
        merge(reinsert)
    assert merge() == expected
    assert merge(reinsert) == [expected[0], (2, "0", 22), *expected[1:]]


def test_merge_touches_only_affected_buckets_and_read_avoids_shuffle(
    spark, tmp_path, capsys
):
    flights = RevisedFlights(spark, str(tmp_path))
    flights.create(raw(spark, "flights", [leg(leg_id=n) for n in (1, IDS_PER_BUCKET)]))
    correction = revision(5, IDS_PER_BUCKET, "upsert", "2019-02-02")

    with unreadable(tmp_path.glob("v*/bucket=0/part-*")):
        flights.merge(raw(spark, "flight_revisions", [correction]))

    assert len(list(tmp_path.glob("v*/bucket=0"))) == 1
    assert rows(flights.read(), "leg_id", "revision_id") == [
        (1, None),
        (IDS_PER_BUCKET, 5),
    ]
    flights.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_mid_month_catch_up_does_not_finalize_the_month(spark, tmp_path):
    legs = [
        leg(received_at=parse_utc(day))
        for day in ("2019-01-10", "2019-01-20", "2019-02-10")
    ]
    summary = IncrementalSummary(spark, str(tmp_path))
    tickets = raw(spark, "tickets", [])

    summary.catch_up(
        raw(spark, "flights", legs[:1]), tickets, until=parse_utc("2019-01-15")
    )
    summary.catch_up(
        raw(spark, "flights", legs), tickets, until=parse_utc("2019-03-01")
    )

    assert rows(summary.summary(), "completed_round_trips") == [(3,)]
    with pytest.raises(TypeError, match="until"):
        summary.catch_up(raw(spark, "flights", legs), tickets)


def test_backfill_picks_up_late_arriving_rows_for_existing_quarter(spark, tmp_path):
    summaries = QuarterlySummaries(spark, str(tmp_path))

    def backfill(num_legs: int, num_tickets: int):
        flights = raw(spark, "flights", [leg()] * num_legs)
        summaries.backfill(flights, raw(spark, "tickets", [ticket()] * num_tickets))
        return rows(summaries.read(), *METRIC_COLUMNS)

    assert backfill(1, 0) == [(1, None)]
    assert backfill(3, 0) == [(3, None)]
    assert backfill(3, 2) == [(3, 200)]
    # Archiving raw rows does not reduce the stored totals.
    assert backfill(1, 1) == [(3, 200)]
