"""Case data as it stood at an earlier moment, from the register and the filings that amended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import utc_date
from gavel.schemas import SCHEDULE_COLUMNS
from gavel.sources.filings import LANDED_FILINGS_SQL

CASE_DATA = ["filing_date", "case_type_id", "is_undertrial", "vulnerability_index", "urgency_score", "status",
             "estimated_duration_blocks", "last_hearing_gap_days"]


def case_versions(cases: DataFrame, landed: DataFrame) -> DataFrame:
    """case_id, day and version of each state of a case: its register row, which has no day, and its landed
    filings by arrival day. A case has at most one of each."""
    data = [F.col(c) for c in CASE_DATA]
    on_record = cases.select("case_id", F.lit(None).cast("date").alias("day"),
                             F.struct(F.lit(None).cast("timestamp").alias("version_ts"), *data).alias("version"))
    filed = landed.select("case_id", F.col("ingest_date").alias("day"),
                          F.struct(F.col("ingest_ts").alias("version_ts"), *data).alias("version"))
    return on_record.unionByName(filed)


def hearings_as_planned(hearings: DataFrame, cases: DataFrame, landed: DataFrame) -> DataFrame:
    """Every hearing row with the case data known at its created_at, and since when (version_ts).

    A filing counts from the moment it arrived, and as a whole: its NULLs are not filled from older versions.
    Hearings of cases without any version by then get NULLs.

    As a case changes at most once a day, two versions can apply on a day: the one that arrived that day and the
    one before. Both are looked up by window over the days of a case, however many hearings it has, and hearings
    then join on case and day, which spreads a case with very many of them over many tasks.
    """
    planned = hearings.select(*SCHEDULE_COLUMNS, utc_date("created_at").alias("day"))
    versions = case_versions(cases, landed)
    asked = planned.select("case_id", "day").distinct().withColumn("version", F.lit(None).cast(versions.schema["version"].dataType))
    earlier = Window.partitionBy("case_id").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    known = (versions.unionByName(asked).groupBy("case_id", "day").agg(F.first("version", ignorenulls=True).alias("today"))
             .withColumn("before", F.last("today", ignorenulls=True).over(earlier)))
    version = F.when(F.col("today.version_ts") <= F.col("created_at"), F.col("today")).otherwise(F.col("before"))
    return (planned.join(known, ["case_id", "day"], "left").withColumn("version", version)
            .select(*SCHEDULE_COLUMNS, "version.*"))


# SQL statement (DuckDB dialect, tables as views) of the result, for cross-checking.
HEARINGS_AS_PLANNED_SQL = f"""
WITH versions AS (
  SELECT case_id, NULL AS version_ts, {", ".join(CASE_DATA)} FROM case_register
  UNION ALL SELECT case_id, ingest_ts, {", ".join(CASE_DATA)} FROM ({LANDED_FILINGS_SQL})),
numbered AS (SELECT *, row_number() OVER () AS number FROM hearing_log)
SELECT {", ".join(f"h.{c}" for c in SCHEDULE_COLUMNS)}, version_ts, {", ".join(f"v.{c}" for c in CASE_DATA)}
FROM numbered h LEFT JOIN versions v ON v.case_id = h.case_id AND (version_ts IS NULL OR version_ts <= h.created_at)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY version_ts DESC NULLS LAST) = 1
"""
