"""The hearing calendar of the whole backlog: every open case over the coming sitting days.

Courts fill day by day. A case that fits no court today waits for tomorrow, so each day depends on
the days before it and the calendar is worked out in sequence. That part stays small however many
cases are open: the d-hour cases placed on a day are the first of those still waiting, and a day
holds at most floor(8 / d) of them a court, so only the first (days x courts x floor(8 / d)) cases
of each duration can ever get a date. Ranking all cases and cutting them to these runs on the
cluster; one task then fills the calendar from at most 20 narrow rows per court and day.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import HOURS_PER_DAY, OPEN_HOUR, priority_score
from gavel.functions.numbering import number_within
from gavel.operators.allocation import available_judges
from gavel.session import fresh_folder

DEFAULT_FROM = "2027-01-01"
DEFAULT_TO = "2027-03-31"
FINISHED = ("closed", "disposed")

# Cases are counted by duration in blocks of this many ranks.
RANK_BLOCK = 10_000

PLACEMENT = "priority_rank long, scheduled_date date, court_id int, judge_id int, start_hour int, end_hour int"


def open_cases(register: DataFrame) -> DataFrame:
    """Cases whose status, whatever its case and outer spaces, is neither closed nor disposed; NULL is open."""
    return register.where(~F.coalesce(F.lower(F.trim("status")).isin(*FINISHED), F.lit(False)))


def _within_capacity(ranked: DataFrame, court_days) -> DataFrame:
    """Ranked cases of 1..8 hours that may get a date: per duration, the first that all court days can hold,
    and the rest of the block of ranks in which that number is reached."""
    block = F.floor(F.col("priority_rank") / RANK_BLOCK).alias("block")
    valid = ranked.where(F.col("duration").between(1, HOURS_PER_DAY)).select("priority_rank", "duration", block)
    counts = valid.groupBy("duration", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("duration").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    capacity = court_days * F.floor(F.lit(HOURS_PER_DAY) / F.col("duration"))
    reached = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .where(F.col("before") < capacity).select("duration", "block"))
    return valid.join(reached, ["duration", "block"], "left_semi").select("priority_rank", "duration")


class Day:
    """The sitting courts of one day, by the hours each has left."""

    def __init__(self, courts: list[int]):
        self.free = {hours: [] for hours in range(1, HOURS_PER_DAY + 1)}
        self.free[HOURS_PER_DAY] = sorted(courts)  # a sorted list is a heap

    def place(self, duration: int) -> tuple[int, int] | None:
        """Book the lowest court with enough hours left: (court, hours used before), None if there is none."""
        fitting = [(courts[0], hours) for hours, courts in self.free.items() if hours >= duration and courts]
        if not fitting:
            return None
        court, hours = min(fitting)
        heapq.heappop(self.free[hours])
        if hours > duration:
            heapq.heappush(self.free[hours - duration], court)
        return court, HOURS_PER_DAY - hours


def fill_calendar(cases: pd.DataFrame, judges_by_day: dict, courts: list[int]) -> list[tuple]:
    """Place cases (priority_rank, duration) day by day: rows of (rank, day, court, judge, start hour, end hour).

    Cases of one duration are placed in rank order on every day, so each duration is a queue, and the
    next case to try is the best-ranked head of a queue whose duration still fits somewhere.
    The used courts of a day go to the available judges with the fewest hours so far, the busiest court
    to the judge with the fewest.
    """
    queues = {int(duration): group.sort_values("priority_rank")["priority_rank"].tolist()[::-1]
              for duration, group in cases.groupby("duration")}
    courts, worked, rows = sorted(courts), {}, []
    for day in sorted(judges_by_day):
        available = judges_by_day[day]
        sitting, booked = Day(courts[: len(available)]), {}
        heads = [(queue[-1], duration) for duration, queue in queues.items() if queue]
        heapq.heapify(heads)
        while heads:
            rank, duration = heapq.heappop(heads)
            slot = sitting.place(duration)
            if slot is None:
                continue  # no later case of this duration fits today
            queues[duration].pop()
            booked.setdefault(slot[0], []).append((rank, slot[1], duration))
            if queues[duration]:
                heapq.heappush(heads, (queues[duration][-1], duration))
        hours = {court: sum(duration for _, _, duration in cases) for court, cases in booked.items()}
        least = heapq.nsmallest(len(booked), available, key=lambda judge: (worked.get(judge, 0), judge))
        for judge, court in zip(least, sorted(booked, key=lambda court: (-hours[court], court)), strict=True):
            worked[judge] = worked.get(judge, 0) + hours[court]
            rows += [(rank, day, court, judge, OPEN_HOUR + used, OPEN_HOUR + used + duration) for rank, used, duration in booked[court]]
    return rows


def plan_backlog(register: DataFrame, courts: DataFrame, judges: DataFrame, holidays: DataFrame, leave: DataFrame,
                 from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """One row per open case: case_id, priority_rank, and its date, court, judge and hours, NULL if it gets none.

    On each day but holidays as many courts sit, lowest ids first, as judges are not on leave. Waiting cases are
    tried in rank order; each takes the lowest court with enough hours left, from 09:00 without gaps. A court has
    one judge a day and a judge one court. Cases without a duration of 1..8 hours are ranked but never placed.
    """
    spark = register.sparkSession
    scored = open_cases(register).select("case_id", F.col("estimated_duration_blocks").alias("duration"), priority_score().alias("score"))
    ranked = number_within(scored, [], [F.col("score").desc_nulls_last(), "case_id"], "priority_rank").drop("score")
    free = available_judges(holidays, judges, leave, from_date, to_date)
    court_days = F.lit(0) + free.agg(F.count_distinct("day")).scalar() * courts.agg(F.count(F.lit(1))).scalar()
    waiting = _within_capacity(ranked, court_days)
    # The registers are small: their ids and the days of leave meet the waiting cases in the planning task.
    resources = free.select("day", F.col("judge_id").alias("id")).unionByName(
        courts.select(F.lit(None).cast("date").alias("day"), F.col("court_id").alias("id")))

    def plan(cases: pd.DataFrame, resources: pd.DataFrame) -> pd.DataFrame:
        is_court = resources["day"].isna()
        by_day = resources[~is_court].groupby("day")["id"].apply(list).to_dict()
        rows = fill_calendar(cases, by_day, resources.loc[is_court, "id"].tolist())
        return pd.DataFrame(rows, columns=["priority_rank", "scheduled_date", "court_id", "judge_id", "start_hour", "end_hour"])

    one = F.lit("all")
    placed = waiting.groupBy(one).cogroup(resources.groupBy(one)).applyInPandas(plan, PLACEMENT)
    path = fresh_folder(spark, "calendar")  # stored, so that the join below knows how small it is
    placed.write.parquet(path)
    return ranked.join(spark.read.schema(PLACEMENT).parquet(path), "priority_rank", "left").select(
        "case_id", F.col("priority_rank").cast("long").alias("priority_rank"), "scheduled_date", "court_id", "judge_id", "start_hour", "end_hour")
