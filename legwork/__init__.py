"""Airline route analytics on Apache Spark.

functions   column expressions: field parsers, route keys, data quality rules
sources     table readers and writers
operators   DataFrame transformations
models      forecasting, segmentation and anomaly scoring
jobs        batch jobs that maintain tables in a directory
streaming   streaming equivalents of the batch jobs
plans       predefined reports, each a function of (spark, data_dir)
"""

from legwork.period import DEFAULT_QUARTER, Quarter

__all__ = ["DEFAULT_QUARTER", "Quarter"]
