"""Build the datasets for the three charts using only a saved route summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs.concurrency import run_concurrently
from legwork.jobs.layout import StorageLayout
from legwork.operators.ranking import RANKING_LIMIT, get_top_routes
from legwork.operators.routes import ROUTE_KEY, SUMMARY_SCHEMA
from legwork.operators.shaping import union_tables
from legwork.operators.skew import top_per_group
from legwork.sources.files import read_table, write_and_reload
from legwork.sources.storage import exists

_COLUMNS = (
    ROUTE_KEY,
    "position",
    "completed_round_trips",
    "operating_profit",
    "on_time_arr_rate",
)


def read_summary(spark: SparkSession, layout: StorageLayout) -> DataFrame:
    """Read the route summary written by the analysis job."""
    path = layout.processed("route_summary")
    if not exists(spark, path):
        raise FileNotFoundError(
            f"No route summary is saved at {path}; the analysis writes it"
        )
    return read_table(spark, path, SUMMARY_SCHEMA)


def build_chart_data(summary: DataFrame) -> dict[str, DataFrame]:
    """Build data for the two ranking bar charts and the profit vs. on-time scatter plot."""

    def rank_top_routes(metric: str) -> DataFrame:
        top_routes = get_top_routes(summary, metric, RANKING_LIMIT)
        return top_per_group(top_routes, [], [F.desc(metric), ROUTE_KEY], RANKING_LIMIT)

    charts = {
        "busiest_routes": rank_top_routes("completed_round_trips"),
        "most_profitable_routes": rank_top_routes("operating_profit"),
        "profit_vs_on_time": summary.withColumn("position", F.lit(None).cast("int")),
    }
    return {name: df.select(*_COLUMNS) for name, df in charts.items()}


def build_charts(
    spark: SparkSession, root: str, output_format: str = "csv"
) -> DataFrame:
    """Write chart datasets to `charts/` under `root` and return their union, labeled by `chart`."""
    layout = StorageLayout(root, output_format)
    charts = build_chart_data(read_summary(spark, layout))
    outputs = run_concurrently(
        spark, lambda name: write_and_reload(charts[name], layout.chart(name)), charts
    )
    return union_tables(outputs, "chart")
