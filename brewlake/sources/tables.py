"""Read the Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.session import ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze record table: one typed row per landed brewery record."""
    return read_table(spark, data_dir, "brewery_feed")


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw page file written by the extraction, with its body."""
    return read_table(spark, data_dir, "landed_pages")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def source_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_meta")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_labels")
