"""The risk of adjournment: what it learns, what it must not know, and its error on the given tables."""

from __future__ import annotations

import datetime as dt
import math

from gavel.operators import adjournment
from gavel.schemas import SCHEDULE, TABLES
from gavel.sources import tables as T

from .conftest import data_dir

AS_OF = dt.date(2026, 10, 1)


def hearing(case, judge, day, outcome):
    return (case, judge, 1, day, "09:00:00", "10:00:00", outcome, dt.datetime(2026, 1, 1))


def risks(spark, rows):
    cases = spark.createDataFrame([], TABLES["case_register"])
    found = adjournment.adjournment_risk(spark.createDataFrame(rows, SCHEDULE), cases, AS_OF).collect()
    return {row.case_id: row.risk for row in found}


def test_judges_differ(spark):
    past = [hearing(f"{judge}-{n}", judge, dt.date(2026, 5, 1), outcome)
            for judge, outcome in ((1, "Adjourned"), (2, "Heard")) for n in range(500)]
    coming = [hearing("a", 1, AS_OF, None), hearing("b", 2, AS_OF, "Scheduled"), hearing("c", None, AS_OF, None), hearing("d", 3, AS_OF, None)]
    found = risks(spark, past + coming)
    assert set(found) == set("abcd") and found["a"] > 0.8 and found["b"] < 0.2 and 0.3 < found["c"] < 0.7 and 0.3 < found["d"] < 0.7
    # Outcomes from the day on have no influence.
    later = risks(spark, past + [(*row[:6], "Adjourned", row[7]) for row in coming])
    assert all(math.isclose(later[case], found[case], abs_tol=1e-6) for case in found)


def test_little_or_one_sided_experience(spark):
    coming = hearing("a", 1, AS_OF, None)
    assert math.isclose(risks(spark, [coming])["a"], 0.5, abs_tol=1e-6)
    assert 0.5 < risks(spark, [coming, *[hearing(f"p{n}", 1, dt.date(2026, 5, 1), "Adjourned") for n in range(50)]])["a"] < 1


def test_error_against_the_general_share(spark):
    root = data_dir("sf0.01")
    log, cases = T.hearing_log(spark, root), T.case_register(spark, root)
    hearings = adjournment.hearings_with_outcome(log, cases).select("case_id", "scheduled_date", "adjourned").toPandas()
    past = hearings[hearings.scheduled_date < AS_OF].adjourned.dropna().astype(float)
    coming = hearings[hearings.scheduled_date >= AS_OF]
    found = adjournment.adjournment_risk(log, cases, AS_OF).toPandas()
    assert len(found) == len(coming) == len(found.drop_duplicates(["case_id", "scheduled_date"]))
    both = found.merge(coming.dropna(), on=["case_id", "scheduled_date"])

    def loss(risk):
        return -sum(math.log(r if hit else 1 - r) for r, hit in zip(risk, both.adjourned, strict=True)) / len(both)
    assert loss(both.risk) <= (1.1 if len(both) < 1000 else 1.03) * loss([past.mean()] * len(both))
