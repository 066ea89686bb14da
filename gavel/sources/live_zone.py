"""The live zone: landed filings stored as Parquet partitioned by arrival day (ingest_date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.schemas import LANDED, LANDED_COLUMNS


def land(landed: DataFrame, path: str) -> None:
    """Write landed filings under their arrival day. Days present in the input are replaced as a
    whole (dynamic partition overwrite), so rewriting the same input gives the same content."""
    (landed.select(*LANDED_COLUMNS).repartitionByRange("ingest_date", "case_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path))


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """All landed filings, read with the explicit filing schema (no inference pass)."""
    return spark.read.schema(LANDED).parquet(path).select(*LANDED_COLUMNS)


def scan_live_filings(spark: SparkSession, path: str, day) -> DataFrame:
    """Landed filings of one arrival day; the day filter prunes every other partition."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return read_live(spark, path).where(F.col("ingest_date") == F.lit(d))
