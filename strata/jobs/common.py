"""Shared helpers of the jobs: table reading and a per-run table store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_job_root
from strata.sources.store import TableStore

# First day whose landings belong to the second run of the two-run loads.
SECOND_RUN_FROM = dt.datetime(2024, 4, 1)
# Last load date of the history in the split-at-a-date examples.
HISTORY_UNTIL = dt.date(2024, 3, 31)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One feed table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def job_store(spark: SparkSession, name: str) -> TableStore:
    """A table store in a folder of its own for one job run."""
    return TableStore(spark, new_job_root(spark, name))


def results_frame(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """Small result records of a job (one per run or control row) as a DataFrame."""
    return spark.createDataFrame(rows, schema)
