"""Test every report on realistic, edge-case and empty tables, using reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from legwork.plans import discover_reports, sql
from legwork.sources.tables import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import assert_tables_equal, append_raw_file, run_sql

REPORTS_WITH_SQL = [name for name in discover_reports() if sql.has_statement(name)]

# These reports describe their input tables, so they return rows even when the inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "route_analysis_run": 10,
    "data_dictionary": 38,
    "ingest_row_counts": 3,
    "join_cardinality": 4,
    "metric_moments": 1,
}


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the test class's selected reports, keyed by report name.

    Reports run concurrently because a single report leaves most cores idle.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda name=name: discover_reports()[name](spark, str(data_dir)).toArrow()
        )
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


class TestRealisticTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return data_root / "sf0.01"

    @pytest.mark.parametrize("name", REPORTS_WITH_SQL)
    def test_report_matches_reference_sql(self, results, data_dir, name):
        assert_tables_equal(
            results[name].result(), run_sql(sql.build_statement(name), data_dir)
        )


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        input_dir = tmp_path_factory.mktemp("awkward")
        write_edge_case_tables(input_dir)
        return input_dir

    @pytest.mark.parametrize("name", discover_reports())
    def test_report_runs_and_matches_reference_sql_if_available(
        self, results, data_dir, name
    ):
        result = results[name].result()
        if name in REPORTS_WITH_SQL:
            assert result.num_rows > 0
            assert_tables_equal(result, run_sql(sql.build_statement(name), data_dir))


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        input_dir = tmp_path_factory.mktemp("empty")
        for name in SCHEMAS:
            append_raw_file(input_dir, name, [])
        return input_dir

    @pytest.mark.parametrize("name", discover_reports())
    def test_report_row_count_on_empty_input(self, results, name):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
