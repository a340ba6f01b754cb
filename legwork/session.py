"""SparkSession setup for the CLI. Library functions use the caller's session as is."""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession


def start_session() -> SparkSession:
    """Get or create a SparkSession from the cluster configuration."""
    SparkContext.getOrCreate(SparkConf().setIfMissing("spark.app.name", "legwork"))
    return SparkSession.builder.getOrCreate()
