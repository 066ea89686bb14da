"""What counsel have to attend: their hearings by date, and the clashes that lead to adjournments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import hour_of
from gavel.operators.hearings import SCHEDULE_SNAPSHOT_SQL, schedule_snapshot

LISTED = ["lawyer_id", "scheduled_date", "case_id", "court_id", "start_time", "end_time"]


def attended_hearings(hearings: DataFrame, appointments: DataFrame) -> DataFrame:
    """Distinct current hearings of each lawyer, who acts from start_date through end_date (NULL: still)."""
    current = schedule_snapshot(hearings).select(*LISTED[1:])
    acting = appointments.where("lawyer_id IS NOT NULL").select("case_id", "lawyer_id", "start_date", "end_date")
    in_period = (F.col("scheduled_date") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("scheduled_date") <= F.col("end_date")))
    return current.join(acting, "case_id").where(in_period).select(*LISTED).distinct()


def _clash_counts(attended: DataFrame) -> DataFrame:
    """How many hearings in other courts overlap each interval that a lawyer has in a court on a date.

    The hearings that overlap [start, end) are those under way at its first hour and those that begin in a
    later one. Both are totals by hour, so no pair of hearings is formed. Equal intervals are counted once,
    which bounds a lawyer's day by the number of courts, however many hearings are listed for it.
    """
    day = ["lawyer_id", "scheduled_date"]
    intervals = (attended.select(*day, "court_id", hour_of("start_time").alias("start"), hour_of("end_time").alias("end"))
                 .where("end > start").groupBy(*day, "court_id", "start", "end").agg(F.count(F.lit(1)).alias("n")))
    hourly = intervals.withColumn("hour", F.explode(F.sequence("start", F.col("end") - 1)))
    begins = F.when(F.col("hour") == F.col("start"), F.col("n")).otherwise(0)

    def elsewhere(number):
        anywhere, here = Window.partitionBy(*day, "hour"), Window.partitionBy(*day, "hour", "court_id")
        return F.sum(number).over(anywhere) - F.sum(number).over(here)
    share = F.when(F.col("hour") == F.col("start"), elsewhere(F.col("n"))).otherwise(elsewhere(begins))
    return hourly.withColumn("share", share).groupBy(*day, "court_id", "start", "end").agg(F.sum("share").alias("clashes"))


def counsel_cause_list(hearings: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each lawyer's current hearings by date with clashes: the number of their other hearings that day in
    another court at overlapping hours. Back-to-back hearings do not clash, nor do hearings without times or
    with an end not after the start. Overlapping appointments to one case list a hearing once."""
    attended = attended_hearings(hearings, appointments)
    rows = attended.withColumns({"start": hour_of("start_time"), "end": hour_of("end_time")})
    return (rows.join(_clash_counts(attended), ["lawyer_id", "scheduled_date", "court_id", "start", "end"], "left")
            .select(*LISTED, F.coalesce("clashes", F.lit(0)).cast("long").alias("clashes")))


# SQL statement (DuckDB dialect, tables as views) of the result, for cross-checking; it compares pairs.
COUNSEL_CAUSE_LIST_SQL = f"""
WITH attended AS (
  SELECT DISTINCT l.lawyer_id, h.scheduled_date, h.case_id, h.court_id, h.start_time, h.end_time
  FROM ({SCHEDULE_SNAPSHOT_SQL}) h JOIN case_lawyers l ON l.case_id = h.case_id AND l.lawyer_id IS NOT NULL
   AND h.scheduled_date >= l.start_date AND h.scheduled_date <= coalesce(l.end_date, DATE '9999-12-31')),
timed AS (
  SELECT *, TRY_CAST(substr(start_time, 1, 2) AS INTEGER) AS s, TRY_CAST(substr(end_time, 1, 2) AS INTEGER) AS e FROM attended)
SELECT a.lawyer_id, a.scheduled_date, a.case_id, a.court_id, a.start_time, a.end_time,
       (SELECT count(*) FROM timed b WHERE b.lawyer_id = a.lawyer_id AND b.scheduled_date = a.scheduled_date
        AND b.court_id <> a.court_id AND a.e > a.s AND b.e > b.s AND a.s < b.e AND b.s < a.e) AS clashes
FROM timed a
"""
