"""Stand-in judges for hearings whose judge is on leave."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import hour_of
from gavel.operators.hearings import schedule_snapshot

HEARING = ["case_id", "scheduled_date", "court_id", "judge_id", "start_time", "end_time"]


def _hours() -> Column:
    """The hours [start, end) of a hearing as bits; NULL without times or with an end not after the start."""
    start, end = hour_of("start_time"), hour_of("end_time")
    one = F.lit(1)
    return F.when(end > start, F.call_function("shiftleft", one, end) - F.call_function("shiftleft", one, start))


def _give_covers(hearings: pd.DataFrame, judges: pd.DataFrame) -> pd.DataFrame:
    """Give each hearing of one day the first judge who is free at its hours, and keep that judge busy."""
    judges = judges.sort_values("free_judge")
    busy = dict(zip(judges["free_judge"], judges["busy"], strict=True))
    covers = []
    hearings = hearings.sort_values(["hours", "place"])
    for hours in hearings["hours"]:
        judge = next((judge for judge, taken in busy.items() if not taken & hours), None)
        if judge is not None:
            busy[judge] |= hours
        covers.append(judge)
    found = hearings[["scheduled_date", "hours", "place"]].assign(cover_judge_id=pd.array(covers, "Int32"))
    return found[found["cover_judge_id"].notna()]


def cover_leave(hearings: DataFrame, judges: DataFrame, leave: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each current hearing whose judge is on leave that day, with a judge who can take it (cover_judge_id).

    A cover is on record as a judge, not on leave, and has at those hours neither a hearing of their own nor
    another cover. It is NULL on holidays, for hearings without hours, and where no judge is left.

    A day is planned in one task. What reaches it is bounded by the number of judges, however many hearings
    the day has: the hours each judge is busy, and of the hearings with equal hours only as many as there are judges.
    """
    current = schedule_snapshot(hearings).select(*HEARING).distinct().withColumn("hours", _hours())
    away = leave.select("judge_id", F.col("leave_date").alias("scheduled_date")).distinct()
    same_hours = Window.partitionBy("scheduled_date", "hours").orderBy("case_id", "court_id", "judge_id", "start_time", "end_time")
    wanting = current.join(away, ["judge_id", "scheduled_date"], "left_semi")
    open_days = wanting.join(holidays.select(F.col("holiday_date").alias("scheduled_date")), "scheduled_date", "left_anti")
    first = (open_days.where("hours IS NOT NULL").withColumn("place", F.row_number().over(same_hours))
             .where(F.col("place") <= judges.count()))

    booked = current.groupBy("scheduled_date", "judge_id").agg(F.bit_or("hours").alias("busy"))
    everyone = judges.agg(F.collect_set("judge_id")).scalar()
    free = (first.select("scheduled_date").distinct().withColumn("judge_id", F.explode(everyone))
            .join(away, ["judge_id", "scheduled_date"], "left_anti").join(booked, ["judge_id", "scheduled_date"], "left")
            .select(F.col("scheduled_date").alias("day"), F.col("judge_id").alias("free_judge"), F.coalesce("busy", F.lit(0)).alias("busy")))
    covers = (first.select("scheduled_date", "hours", "place").groupBy("scheduled_date").cogroup(free.groupBy("day"))
              .applyInPandas(_give_covers, "scheduled_date date, hours int, place int, cover_judge_id int"))
    given = first.join(covers, ["scheduled_date", "hours", "place"]).select(*HEARING, "cover_judge_id")
    return wanting.select(*HEARING).join(given, HEARING, "left")
