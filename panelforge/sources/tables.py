"""Readers for the panel's stored tables.

Each table is one parquet dataset under a data folder.  Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PANEL = "customer_months"
EXPORT_LINES = "export_lines"
PRICE_INDEX = "price_index"
REGION_ALIASES = "region_aliases"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, by name, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def read_region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGION_ALIASES)


def latest_price_index(price_index: DataFrame, period: str = "Month") -> DataFrame:
    """One ``(period, cer)`` row per month: the figure with the latest publication wins.

    Revised figures supersede preliminary ones; copies of one publication are equal, so the
    max over ``(published_at, cer)`` is deterministic.
    """
    return (
        price_index.groupBy(period)
        .agg(F.max(F.struct("published_at", "cer")).alias("latest"))
        .select(period, F.col("latest.cer").alias("cer"))
    )


def read_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_price_index(read_table(spark, data_dir, PRICE_INDEX))
