"""Hand-worked cases for scoring, KPIs, labels and box statistics, plus small edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gavel.functions.numbering import number_within
from gavel.operators import kpis, reports
from gavel.schemas import CASE_REGISTER, SCHEDULE

D = dt.date(2025, 7, 8)


def _kpi_inputs(spark):
    # Made-up cases and hearings for the test.
    cases = [("A", True, dt.date(2025, 7, 1)), ("B", True, dt.date(2025, 6, 30)), ("C", False, dt.date(2025, 7, 5)),
             ("D", True, dt.date(2025, 7, 10)), ("E", True, dt.date(2025, 7, 7))]
    register = spark.createDataFrame(
        [(c, None, f, 1, 1, u, 0.1, 0.1, "Pending", 1, 0, None) for c, u, f in cases], CASE_REGISTER)
    hearings = [("A", 1, "Adjourned"), ("B", 1, None), ("C", 1, "Scheduled"), ("D", 2, "adjourned")]
    log = spark.createDataFrame([(c, j, 1, D, "09:00:00", "10:00:00", o, dt.datetime(2025, 7, 1)) for c, j, o in hearings],
                                SCHEDULE)
    return log, register


def test_daily_kpis_golden(spark):
    log, register = _kpi_inputs(spark)
    (row,) = kpis.daily_kpis(log, register).collect()
    assert row.fairness_index == pytest.approx(0.292893, abs=1e-6)
    assert row.undertrial_percentage == pytest.approx(50.0)
    assert row.avg_delay_days == pytest.approx(4.0)
    assert row.adjournment_rate == pytest.approx(25.0)


def test_kpi_header_text(spark):
    log, register = _kpi_inputs(spark)
    (row,) = kpis.kpi_header(kpis.daily_kpis(log, register)).collect()
    assert (row.fairness_index, row.undertrial_percentage, row.avg_delay_days, row.adjournment_rate) == \
        ("0.29", "50.00%", "4.00", "25.00%")


def test_kpis_on_empty_input(spark):
    log, register = _kpi_inputs(spark)
    empty = log.where(F.lit(False))
    assert kpis.daily_kpis(empty, register).count() == 0
    day = spark.createDataFrame([(D,)], "scheduled_date date")
    (row,) = kpis.kpis_for_day(kpis.daily_kpis(empty, register), day).collect()
    assert (row.fairness_index, row.undertrial_percentage, row.avg_delay_days, row.adjournment_rate) == (1.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("counts,expected", [([10, 1, 1], -0.299038), ([3, 1], 0.292893), ([5], 1.0)])
def test_fairness_golden(spark, counts, expected):
    rows = [(f"c{j}-{i}", j, 1, D, None, None, None, dt.datetime(2025, 1, 1))
            for j, n in enumerate(counts, start=1) for i in range(n)]
    (row,) = kpis.fairness_index(spark.createDataFrame(rows, SCHEDULE)).collect()
    assert row.fairness_index == pytest.approx(expected, abs=1e-6)


def test_box_stats_golden(spark):
    register = spark.createDataFrame(
        [(f"K{i}", None, dt.date(2025, 1, 1), 3, 1, True, 0.1, 0.1, "x", 1, 0, None) for i in range(6)], CASE_REGISTER)
    delays = [1, 2, 3, 4, 5, 40]
    log = spark.createDataFrame(
        [(f"K{i}", 1, 1, dt.date(2025, 1, 1) + dt.timedelta(days=d), None, None, None, None) for i, d in enumerate(delays)],
        SCHEDULE)
    (row,) = reports.delay_box_stats(log, register).collect()
    assert (row.n, row.q1, row.median, row.q3) == (6, 2.25, 3.5, 4.75)
    assert (row.whisker_low, row.whisker_high, row.outlier_count) == (1, 5, 1)


def test_approximate_quartiles_within_rank_error(spark):
    from gavel.plans import jobs
    from .conftest import data_dir
    root = data_dir("sf0.01")
    exact = {}
    for r in jobs.delay_by_case_type(spark, root).where("delay_days IS NOT NULL").collect():
        exact.setdefault(r.case_type_id, []).append(r.delay_days)
    for r in jobs.delay_quantiles_approx(spark, root).collect():
        values = sorted(exact[r.case_type_id])
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values
            lo, hi = values.index(q), n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_numbering_is_exact_with_a_hot_group(spark):
    from pyspark.sql import Window
    df = spark.range(0, 50000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 7919 % 1000).alias("s"), "id")
    got = number_within(df, ["g"], [F.col("s").desc(), "id"], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(F.col("s").desc(), "id")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    keys = number_within(df, [], ["id"], "k", start=40).agg(F.min("k"), F.max("k"), F.countDistinct("k")).first()
    assert tuple(keys) == (41, 50040, 50000)


def test_numbering_matches_row_number_on_random_shapes(spark):
    import random
    from pyspark.sql import Window
    rng = random.Random(11)
    for trial in range(3):
        n_groups = rng.choice([1, 3, 40])
        rows = [(rng.choice([None] + list(range(n_groups))), rng.randint(0, 5), i) for i in range(rng.randint(1, 3000))]
        df = spark.createDataFrame(rows, "g int, s int, id long").repartition(rng.randint(1, 9))
        order = [F.col("s").desc(), F.col("id")]
        want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        got = number_within(df, ["g"], order, "n")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, trial


def test_hearing_gaps_and_lawyer_caseload(spark):
    day = dt.date
    run = dt.datetime(2026, 4, 1)
    hearings = spark.createDataFrame([("a", day(2026, 5, d), run) for d in (1, 4, 4, 7)] + [("gone", day(2026, 5, 1), run)],
                                     "case_id string, scheduled_date date, created_at timestamp")
    cases = spark.createDataFrame([("a", None), ("b", 1)], "case_id string, case_type_id int")
    assert [tuple(r) for r in reports.hearing_gaps(hearings, cases).collect()] == [(None, 3, 2)]
    acting = spark.createDataFrame(
        [("A", 7, day(2026, 1, 31), day(2026, 2, 1)), ("B", 7, day(2026, 2, 10), None), ("B", 7, day(2026, 3, 1), None),
         ("C", 7, day(2026, 2, 10), day(2026, 2, 9))], "case_id string, lawyer_id long, start_date date, end_date date")
    found = reports.lawyer_caseload(acting, day(2026, 3, 5)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(7, day(2026, 1, 1), 1), (7, day(2026, 2, 1), 2), (7, day(2026, 3, 1), 1)]
