"""Case stores that readers see grow by whole days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gavel.plans import jobs
from gavel.schemas import LANDED
from gavel.sinks import cases

from .compare import spark_rows
from .conftest import data_dir

FIRST, SECOND = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


def filing(case, day, parties=None, documents=None):
    """A made-up filing with so many parties and documents."""
    values = {"case_id": case, "ingest_date": day, "ingest_ts": dt.datetime(day.year, day.month, day.day),
              "parties": parties and [(1, "A. Name", "Petitioner")] * parties,
              "documents": documents and [("d", "Affidavit", "text", 1, None)] * documents}
    return tuple(values.get(field.name) for field in LANDED.fields)


def test_all_days_are_loaded(spark):
    root = data_dir("odd")
    size = {name: F.coalesce(F.sum(F.size(F.coalesce(name, F.array()))), F.lit(0)) for name in ("parties", "documents")}
    want = jobs.decoded(spark, root).groupBy("ingest_date").agg(
        F.count("*").alias("cases"), size["parties"].alias("parties"), size["parties"].alias("case_parties"), size["documents"].alias("documents"))
    assert spark_rows(jobs.load_filing_days(spark, root)) == spark_rows(want)
