"""Written intermediate tables: lineage ends at a Parquet copy that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_job_root


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new folder below the session's shared storage root.

    Spark removes the shuffle files behind them once they are written, so a job of several
    steps needs disk space for one step at a time.
    """
    spark = df.sparkSession
    path = new_job_root(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and text of each document, as ``doc_id`` and ``text`` (a NULL text is empty)."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
