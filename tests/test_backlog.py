"""The backlog calendar against a literal day-by-day search."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from gavel.functions.columns import priority_score
from gavel.operators import backlog
from gavel.plans import jobs
from gavel.schemas import TABLES
from gavel.sources import tables as T

from .conftest import data_dir

DAY = dt.timedelta(days=1)


def literal_placements(cases, courts, judges, holidays, leave, first, last):
    """{rank: (day, court, start, end)} by trying every waiting case on every court of every day."""
    placed, day = {}, first
    while day <= last:
        judges_in = [j for j in judges if (j, day) not in leave]
        if day not in holidays:
            used = dict.fromkeys(sorted(courts)[: len(judges_in)], 0)
            for rank, d in sorted(cases.items()):
                if rank in placed or d is None or not 1 <= d <= 8:
                    continue
                court = next((c for c, u in used.items() if u + d <= 8), None)
                if court is not None:
                    placed[rank] = day, court, 9 + used[court], 9 + used[court] + d
                    used[court] += d
        day += DAY
    return placed


def check(spark, register, courts, judges, holidays, leave, first, last):
    found = backlog.plan_backlog(register, courts, judges, holidays, leave, first, last).collect()
    ids = [row[0] for row in courts.select("court_id").collect()]
    judge_ids = [row[0] for row in judges.select("judge_id").collect()]
    away = {(row.judge_id, row.leave_date) for row in leave.collect()}
    closed = {row.holiday_date for row in holidays.collect()}
    cases = backlog.open_cases(register).select("case_id", "estimated_duration_blocks", priority_score().alias("s")).collect()
    order = sorted(cases, key=lambda c: (c.s is None, -(c.s or 0), c.case_id))
    assert [(r.case_id, r.priority_rank) for r in sorted(found, key=lambda r: r.priority_rank)] == [
        (c.case_id, rank) for rank, c in enumerate(order, 1)]
    want = literal_placements({rank: c.estimated_duration_blocks for rank, c in enumerate(order, 1)}, ids, judge_ids,
                              closed, away, first, last)
    got = {r.priority_rank: (r.scheduled_date, r.court_id, r.start_hour, r.end_hour) for r in found if r.scheduled_date}
    assert got == want
    # Judges: one a court and day, not on leave, and nobody idle has fewer hours from earlier days.
    days = defaultdict(lambda: defaultdict(set))
    hours = defaultdict(int)
    for r in found:
        if r.scheduled_date:
            days[r.scheduled_date][r.judge_id].add(r.court_id)
    for day in sorted(days):
        sitting = days[day]
        assert all(len(c) == 1 for c in sitting.values())
        assert len({c for own in sitting.values() for c in own}) == len(sitting)
        idle = [hours[j] for j in judge_ids if j not in sitting and (j, day) not in away]
        assert not any((j, day) in away for j in sitting)
        assert max(hours[j] for j in sitting) <= min(idle, default=10**9)
        for r in found:
            if r.scheduled_date == day:
                hours[r.judge_id] += r.end_hour - r.start_hour
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_calendar_equals_literal_search(spark, name):
    root = data_dir(name)
    register = T.case_register(spark, root)
    if name == "odd":
        register = register.dropDuplicates(["case_id"])
    check(spark, register, T.courts(spark, root), T.judges(spark, root), T.court_holidays(spark, root),
          T.judge_leave(spark, root), dt.date(2027, 1, 1), dt.date(2027, 1, 12))


def test_leave_holidays_and_cases_that_never_fit(spark, monkeypatch):
    """Made-up registers: three courts, three judges, one of them away, a holiday, and more cases than fit."""
    monkeypatch.setattr(backlog, "RANK_BLOCK", 7)  # so that many blocks of ranks are cut off
    first = dt.date(2027, 1, 1)

    def table(name, rows):
        names = TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], TABLES[name])
    hours = [3, 8, 1, 5, 9, 2, 0, 4, None, 6, 7, 3]
    register = table("case_register", [
        {"case_id": f"c{n:03}", "estimated_duration_blocks": hours[n % 12], "is_undertrial": n % 3 == 0,
         "vulnerability_index": 0.5, "last_hearing_gap_days": n % 5 - 1, "urgency_score": n % 7 / 7,
         "status": [None, "Pending", " CLOSED ", "Active", "disposed", "Closed?"][n % 6]} for n in range(400)])
    courts = table("courts", [{"court_id": c, "court_name": "x", "level": "District"} for c in (4, 2, 9)])
    judges = table("judges", [{"judge_id": j, "full_name": "x"} for j in (1, 5, 3)])
    leave = table("judge_leave", [{"judge_id": 5, "leave_date": first + DAY}] + [{"judge_id": j, "leave_date": first + 3 * DAY} for j in (1, 3, 5)])
    holidays = table("court_holidays", [{"holiday_date": first + 2 * DAY}])
    found = check(spark, register, courts, judges, holidays, leave, first, first + 5 * DAY)
    by_day = {r.scheduled_date for r in found}
    assert by_day == {None, first, first + DAY, first + 4 * DAY, first + 5 * DAY}
    assert {r.court_id for r in found if r.scheduled_date == first + DAY} == {2, 4}
    nothing = backlog.plan_backlog(register.limit(0), courts, judges, holidays, leave, first, first)
    assert nothing.isEmpty()
    unplaced = backlog.plan_backlog(register, courts, judges.limit(0), holidays, leave, first, first)
    assert unplaced.where("scheduled_date IS NOT NULL").isEmpty() and unplaced.count() == len(found)


def test_job_covers_every_open_case(spark):
    root = data_dir("sf0.01")
    plan = jobs.plan_backlog(spark, root)
    assert plan.count() == backlog.open_cases(T.case_register(spark, root)).count()
    assert plan.where("scheduled_date IS NOT NULL").count() > 0
