"""Table profiling: change-volume estimates, file health and row-count checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Planning defaults of the change-volume estimate: percent of rows changed per day,
# bytes per changed row and change-log overhead factor.
CHANGE_PCT = 1.0
ROW_BYTES = 200
LOG_OVERHEAD = 2.0

# File-health thresholds: a table is fragmented when its mean file is below 25 MB and
# it has more than 10 files, and has oversized files when the mean is above 2,048 MB.
FRAGMENTED_MEAN_MB = 25
FRAGMENTED_MIN_FILES = 10
OVERSIZED_MEAN_MB = 2048

_MB = 1024 * 1024
_GB = 1024 * 1024 * 1024


def change_volume(
    tables: Mapping[str, DataFrame],
    pct: float = CHANGE_PCT,
    row_bytes: int = ROW_BYTES,
    overhead: float = LOG_OVERHEAD,
) -> DataFrame:
    """Per table: ``Row_Count``, ``DailyChangeRows`` (rows * pct / 100, truncated) and
    ``EstimatedLogGrowthMB`` (from the untruncated product), largest first.

    The counts are one union of global aggregates, so every table, empty ones
    included, yields exactly one row and each count is a partial-aggregate scan.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("Row_Count")).select(F.lit(name).alias("TableName"), "Row_Count")
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    daily = F.col("Row_Count").cast("double") * F.lit(pct) / F.lit(100.0)
    return counts.select(
        "TableName",
        F.col("Row_Count").cast("bigint").alias("Row_Count"),
        F.floor(daily).cast("bigint").alias("DailyChangeRows"),
        (daily * F.lit(float(row_bytes)) * F.lit(float(overhead)) / F.lit(float(_MB))).alias("EstimatedLogGrowthMB"),
    ).orderBy(F.col("EstimatedLogGrowthMB").desc())


def change_volume_total(estimates: DataFrame) -> DataFrame:
    """Sum of the log growth and of the already truncated daily rows."""
    return estimates.agg(
        F.sum("EstimatedLogGrowthMB").alias("TotalEstimatedLogGrowthMB"),
        F.sum("DailyChangeRows").cast("bigint").alias("TotalDailyChangeRows"),
    )


def health_flag(mean_bytes: Column, files: Column) -> Column:
    """``FRAGMENTED``, ``OVERSIZED FILES`` or ``OK`` from the unrounded mean file size."""
    mean_mb = mean_bytes / F.lit(float(_MB))
    return (
        F.when((mean_mb < FRAGMENTED_MEAN_MB) & (files > FRAGMENTED_MIN_FILES), F.lit("FRAGMENTED"))
        .when(mean_mb > OVERSIZED_MEAN_MB, F.lit("OVERSIZED FILES"))
        .otherwise(F.lit("OK"))
    )


def file_health(files: DataFrame, table_col: str = "table", length_col: str = "length") -> DataFrame:
    """Storage report per table of a file inventory ``(table, path, length)``: size in GB
    (3 places), file count, mean file size in MB (2 places) and the health flag."""
    g = files.groupBy(F.col(f"`{table_col}`").alias("table")).agg(
        F.sum(F.col(f"`{length_col}`").cast("double")).alias("_bytes"), F.count(F.lit(1)).alias("_files")
    )
    mean = F.col("_bytes") / F.col("_files")
    return g.select(
        "table",
        F.round(F.col("_bytes") / F.lit(float(_GB)), 3).alias("size_gb"),
        F.col("_files").cast("int").alias("num_files"),
        F.round(mean / F.lit(float(_MB)), 2).alias("avg_file_mb"),
        health_flag(mean, F.col("_files")).alias("health_flag"),
    )


def file_inventory(spark: SparkSession, tables: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """``(table, path, length)`` of the Parquet files below each table's folder (or
    folders), listed by the ``binaryFile`` source without reading file contents."""
    parts = []
    for name, paths in tables.items():
        folders = [paths] if isinstance(paths, str) else list(paths)
        listed = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(folders)
            .select(F.lit(name).alias("table"), F.col("path"), F.col("length"))
        )
        parts.append(listed)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_check(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per (name, source, copy): both row counts and whether they are equal.

    Both sides of every pair are counted in one aggregation over a tagged union; an empty
    row for each pair keeps those whose tables are both empty."""
    parts = []
    for name, source, copy in pairs:
        parts.append(source.sparkSession.range(1).select(F.lit(name).alias("table"), F.lit(0).alias("_s"), F.lit(0).alias("_c")))
        parts.append(source.select(F.lit(name).alias("table"), F.lit(1).alias("_s"), F.lit(0).alias("_c")))
        parts.append(copy.select(F.lit(name).alias("table"), F.lit(0).alias("_s"), F.lit(1).alias("_c")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = tagged.groupBy("table").agg(
        F.sum("_s").cast("bigint").alias("source_rows"), F.sum("_c").cast("bigint").alias("copy_rows")
    )
    return counts.withColumn("matches", F.col("source_rows") == F.col("copy_rows"))


# Reference SQL (DuckDB) for the per-table change-volume estimate.
CHANGE_VOLUME_SQL = """
WITH c AS (
  SELECT 'mkt_properties' AS TableName, count(*) AS n FROM mkt_properties UNION ALL
  SELECT 'mkt_units', count(*) FROM mkt_units UNION ALL
  SELECT 'mkt_periods', count(*) FROM mkt_periods UNION ALL
  SELECT 'mkt_prices', count(*) FROM mkt_prices UNION ALL
  SELECT 'mkt_comps', count(*) FROM mkt_comps UNION ALL
  SELECT 'unit_status_raw', count(*) FROM unit_status_raw UNION ALL
  SELECT 'lease_raw', count(*) FROM lease_raw UNION ALL
  SELECT 'guest_cards_east', count(*) FROM guest_cards_east UNION ALL
  SELECT 'guest_cards_west', count(*) FROM guest_cards_west UNION ALL
  SELECT 'etl_control', count(*) FROM etl_control UNION ALL
  SELECT 'etl_control_incoming', count(*) FROM etl_control_incoming UNION ALL
  SELECT 'gold_control', count(*) FROM gold_control
)
SELECT TableName, n::BIGINT AS Row_Count, trunc(n * 1.0 / 100)::BIGINT AS DailyChangeRows,
       n * 1.0 / 100 * 200 * 2.0 / (1024 * 1024) AS EstimatedLogGrowthMB
FROM c ORDER BY EstimatedLogGrowthMB DESC
"""

# Reference SQL (DuckDB) for the database-wide change-volume totals.
CHANGE_VOLUME_TOTAL_SQL = f"""
SELECT sum(EstimatedLogGrowthMB) AS TotalEstimatedLogGrowthMB,
       sum(DailyChangeRows)::BIGINT AS TotalDailyChangeRows
FROM ({CHANGE_VOLUME_SQL})
"""
