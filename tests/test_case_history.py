"""Case data as planned, pending cases, cover for leave and KPI records on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from gavel.operators import cover, kpis, pending, versions
from gavel.schemas import LANDED, LANDED_COLUMNS, SCHEDULE, TABLES
from gavel.streaming import kpi_records

from .compare import spark_rows


def hearing(case="a", judge=1, court=1, day=dt.date(2026, 5, 20), start=9, end=10, outcome=None, run=dt.datetime(2026, 5, 1)):
    return (case, judge, court, day, start and f"{start:02}:00:00", end and f"{end:02}:00:00", outcome, run)


def rows_of(spark, schema, *rows):
    """Rows that have only some of the columns."""
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema.fields) for row in rows], schema)


def test_hearings_see_the_case_as_it_was(spark):
    def filed(day, hour, urgency):
        at = dt.datetime(2026, 5, day, hour)
        return {"case_id": "a", "ingest_ts": at, "ingest_date": at.date(), "urgency_score": urgency}
    cases = rows_of(spark, TABLES["case_register"], {"case_id": "a", "urgency_score": 0.2})
    landed = rows_of(spark, LANDED, filed(3, 12, 0.9), filed(8, 12, None), {**filed(3, 12, 0.5), "case_id": "b"}).select(*LANDED_COLUMNS)
    runs = [dt.datetime(2026, 5, day, hour) for day, hour in [(2, 0), (3, 11), (3, 12), (4, 0), (4, 0), (8, 11), (8, 13), (9, 0)]]
    hearings = spark.createDataFrame([hearing(run=run) for run in runs] + [hearing("b", run=runs[0]), hearing("x")], SCHEDULE)
    found = versions.hearings_as_planned(hearings, cases, landed).collect()
    assert sorted((r.created_at, r.urgency_score) for r in found if r.case_id == "a" and r.urgency_score) == [
        *zip(runs[:6], [0.2, 0.2, 0.9, 0.9, 0.9, 0.9], strict=True)]
    assert {r.created_at: r.version_ts for r in found if r.case_id == "a" and r.urgency_score is None} == {
        run: dt.datetime(2026, 5, 8, 12) for run in runs[6:]}
    assert [(r.urgency_score, r.version_ts) for r in found if r.case_id in "bx"] == [(None, None)] * 2


def test_pending_cases(spark):
    def case(name, day, status="open", court=1):
        return {"case_id": name, "filing_date": day, "status": status, "court_id": court}
    cases = rows_of(spark, TABLES["case_register"], case("a", dt.date(2026, 1, 5)), case("b", dt.date(2026, 1, 9)),
                    case("c", dt.date(2026, 3, 2)), case("d", dt.date(2026, 1, 1), " Closed "), case("e", None),
                    case("f", dt.date(2026, 2, 10), "disposed", None))
    log = [hearing("a", day=dt.date(2026, 3, 3), outcome=" Disposed"), hearing("a", day=dt.date(2026, 4, 3), outcome="disposed"),
           # a later run took this one back
           hearing("b", day=dt.date(2026, 2, 3), outcome="disposed"), hearing("b", day=dt.date(2026, 2, 3), run=dt.datetime(2026, 5, 2)),
           hearing("f", day=dt.date(2026, 1, 3), outcome="disposed")]
    found = spark_rows(pending.case_backlog(cases, spark.createDataFrame(log * 2, SCHEDULE)))
    assert found == spark_rows(spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), 2, 0, 2), (1, dt.date(2026, 3, 1), 1, 1, 2), (None, dt.date(2026, 2, 1), 1, 1, 0)],
        "court_id int, month date, filed long, disposed long, pending long"))


def covers(spark, log, judges, leave, holidays=()):
    tables = [rows_of(spark, TABLES["judges"], *[{"judge_id": j, "full_name": "n"} for j in judges]),
              rows_of(spark, TABLES["judge_leave"], *[{"judge_id": j, "leave_date": d} for j, d in leave]),
              rows_of(spark, TABLES["court_holidays"], *[{"holiday_date": d} for d in holidays])]
    return cover.cover_leave(spark.createDataFrame(log, SCHEDULE), *tables).collect()


def test_cover_for_a_judge_on_leave(spark):
    day, feast = dt.date(2026, 5, 20), dt.date(2026, 5, 21)
    log = [hearing("a", start=9, end=11), hearing("b", start=10, end=12), hearing("c", 2, 2, start=11, end=12),
           hearing("d", start=None), hearing("e", start=12, end=12), hearing("f", day=feast), hearing("g", 2, day=feast)]
    found = covers(spark, log * 2, [1, 2], [(1, day), (1, feast)], [feast])
    assert sorted((r.case_id, r.cover_judge_id) for r in found) == [("a", 2), ("b", None), ("d", None), ("e", None), ("f", None)]


def test_no_free_judge_is_left_without_need(spark):
    rng = random.Random(4)
    days = [dt.date(2026, 5, 1) + dt.timedelta(n) for n in range(5)]
    judges = range(1, 9)
    leave = {(rng.choice(judges), rng.choice(days)) for _ in range(15)}
    log = [hearing(f"c{n}", rng.choice(judges), rng.randint(1, 3), rng.choice(days), start := rng.randint(9, 15), start + rng.randint(0, 3))
           for n in range(250)]
    found = covers(spark, log, judges, leave)
    assert len(found) == sum((row[1], row[3]) in leave for row in log)

    def hours(start, end):
        return set(range(int(start[:2]), int(end[:2])))
    own, given = defaultdict(set), defaultdict(list)
    for _, judge, _, day, start, end, *_ in log:
        own[judge, day] |= hours(start, end)
    for row in found:
        if row.cover_judge_id:
            given[row.cover_judge_id, row.scheduled_date].append(hours(row.start_time, row.end_time))
    for key, parts in given.items():
        assert key not in leave and not own[key] & set().union(*parts) and sum(map(len, parts)) == len(set().union(*parts))
    for row in found:
        wanted = hours(row.start_time, row.end_time)
        if wanted and not row.cover_judge_id:
            assert all((judge, row.scheduled_date) in leave or wanted & own[judge, row.scheduled_date].union(*given[judge, row.scheduled_date])
                       for judge in judges)


def test_kpi_records_follow_the_stream(spark, tmp_path):
    first, second = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    cases = rows_of(spark, TABLES["case_register"], {"case_id": "a", "filing_date": dt.date(2026, 5, 1), "is_undertrial": True})
    source, base = str(tmp_path / "hearings"), str(tmp_path / "kpis")
    batches = [[hearing(day=first)] * 3 + [hearing(day=second), hearing(day=None)],
               [hearing("b", 2, day=first, outcome="Adjourned")], [hearing(day=None)]]
    so_far, written = [], {}
    for batch in batches:
        so_far += batch
        spark.createDataFrame(batch, SCHEDULE).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            kpi_records.keep_records(spark, source, cases, base, max_files_per_trigger=1)
        records = kpi_records.read_records(spark, base)
        assert spark_rows(records) == spark_rows(kpis.daily_kpis(spark.createDataFrame(so_far, SCHEDULE), cases))
        fairness = {row.scheduled_date: round(row.fairness_index, 6) for row in records.collect()}
        assert fairness[first] == (1.0 if batch is batches[0] else 0.292893)
        files = {file for file in records.inputFiles() if str(second) in file}
        assert written.setdefault(second, files) == files
    # A batch that is delivered again after a stop replaces its own sums.
    kpi_records.update_records(spark.createDataFrame(batches[2], SCHEDULE), 2, cases, base)
    kpi_records.update_records(spark.createDataFrame(batches[1], SCHEDULE), 1, cases, base)
    assert spark_rows(kpi_records.read_records(spark, base)) == spark_rows(kpis.daily_kpis(spark.createDataFrame(so_far, SCHEDULE), cases))
