"""Readers for the operational tables, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so scans prune columns and push filters."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def courts(spark, root):
    return read_table(spark, root, "courts")


def judges(spark, root):
    return read_table(spark, root, "judges")


def case_types(spark, root):
    return read_table(spark, root, "case_types")


def court_holidays(spark, root):
    return read_table(spark, root, "court_holidays")


def judge_leave(spark, root):
    return read_table(spark, root, "judge_leave")


def lawyers(spark, root):
    return read_table(spark, root, "lawyers")


def case_lawyers(spark, root):
    return read_table(spark, root, "case_lawyers")


def case_register(spark, root):
    return read_table(spark, root, "case_register")


def hearing_log(spark, root):
    return read_table(spark, root, "hearing_log")


def filing_messages(spark, root):
    return read_table(spark, root, "filing_messages")


# SQL statements (DuckDB dialect, tables as views) of the plain scans, for cross-checking.
SCAN_HISTORY_SQL = "SELECT * FROM hearing_log"
SCAN_SCHEDULE_DAY_SQL = "SELECT * FROM hearing_log WHERE scheduled_date = (SELECT max(scheduled_date) FROM hearing_log)"
SCAN_RESOURCES_SQL = "SELECT 'court' AS kind, court_id AS id FROM courts UNION ALL SELECT 'judge', judge_id FROM judges"
