"""Readers for the input tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BRONZE = "bronze_bookings"
LANDED_LINES = "landed_lines"
ROW_FIXES = "row_fixes"
PASS_PLANS = "pass_plans"
BENEFIT_TYPES = "benefit_types"
HOLIDAYS = "holidays"
CATEGORY_ALIASES = "category_aliases"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BRONZE)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_LINES)


def row_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROW_FIXES)


def pass_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PASS_PLANS)


def benefit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BENEFIT_TYPES)


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLIDAYS)


def category_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATEGORY_ALIASES)
