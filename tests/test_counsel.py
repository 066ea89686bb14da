"""Cause lists of counsel on hand-made hearings."""

from __future__ import annotations

import datetime as dt

from gavel.operators.counsel import counsel_cause_list
from gavel.schemas import SCHEDULE, TABLES

DAY = dt.date(2026, 5, 4)
RUN = dt.datetime(2026, 5, 1)


def hearing(case, court, start, end, day=DAY):
    return (case, 1, court, day, start and f"{start:02}:00:00", end and f"{end:02}:00:00", None, RUN)


def test_clashes_between_courts(spark):
    rows = [hearing("a", 1, 9, 12), hearing("b", 2, 11, 13), hearing("c", 2, 12, 14), hearing("d", 1, 10, 11),
            hearing("e", 3, None, 12), hearing("f", 3, 12, 12), hearing("g", 3, 9, 17), hearing("h", 2, 11, 13),
            hearing("a", 1, 9, 12), hearing("b", 2, 11, 13, DAY + dt.timedelta(1)), hearing("b", 2, 9, 10, None)]
    hearings = spark.createDataFrame(rows, SCHEDULE)
    before, after = DAY - dt.timedelta(30), DAY + dt.timedelta(30)
    acting = [(case, 7, before, None) for case in "abcdefh"] + [
        ("a", 7, DAY, DAY), ("a", 7, before, after),     # overlaps the first appointment
        ("g", 7, after, None), ("g", 7, DAY, before),    # not yet acting; ends before it starts
        ("g", 8, before, DAY), ("a", 8, DAY, None), ("d", 9, before, DAY - dt.timedelta(1))]
    found = counsel_cause_list(hearings, spark.createDataFrame(acting, TABLES["case_lawyers"])).collect()
    listed = {(r.lawyer_id, r.scheduled_date, r.case_id): r.clashes for r in found}
    assert len(found) == len(listed)
    # a (court 1, 9-12) overlaps b and h (court 2, 11-13); c begins when a ends; d is in a's own court.
    assert listed == {
        (7, DAY, "a"): 2, (7, DAY, "b"): 1, (7, DAY, "h"): 1, (7, DAY, "c"): 0, (7, DAY, "d"): 0, (7, DAY, "e"): 0, (7, DAY, "f"): 0,
        (7, DAY + dt.timedelta(1), "b"): 0, (8, DAY, "g"): 1, (8, DAY, "a"): 1}
