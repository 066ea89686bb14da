"""The daily mart refresh: the day's KPIs from the current schedule, and reloads of the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import hearings as H
from gavel.operators import kpis
from gavel.sinks import store


def refresh_marts(hearings: DataFrame, cases: DataFrame, as_of, base: str) -> DataFrame:
    """Compute the KPI row of ``as_of`` from that day's snapshot rows and the case register, write it
    to the KPI mart (replacing the date's row), reload the schedule and case marts, and return the
    stored KPI row. A day without hearings gets 1.0, 0.0, 0.0, 0.0."""
    spark = hearings.sparkSession
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    snap = H.schedule_snapshot(hearings).where(F.col("scheduled_date") == F.lit(day))
    day_frame = spark.range(1).select(F.lit(day).alias("scheduled_date"))
    row = kpis.kpis_for_day(kpis.daily_kpis(snap, cases), day_frame)
    store.mart_kpis(row, f"{base}/kpis")
    store.mart_schedules(hearings, f"{base}/schedules")
    store.mart_cases(cases, f"{base}/cases")
    return store.read_kpi_mart(spark, f"{base}/kpis").where(F.col("date") == F.lit(day))
