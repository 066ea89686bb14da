"""What jobs must not repeat: shuffles of pairs and hearings, and the parsing of messages. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from gavel.operators import  versions
from gavel.schemas import CASE_REGISTER, MESSAGE, SCHEDULE
from gavel.sources import filings

DAY = dt.date(2026, 5, 4)
RUN = dt.datetime(2026, 5, 1)


def booked(spark, *rows):
    """Hearings from (case, judge, court, start, end) on one day."""
    return spark.createDataFrame([(case, judge, court, DAY, f"{start:02}:00:00", f"{end:02}:00:00", None, RUN)
                                  for case, judge, court, start, end in rows], SCHEDULE)


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def messages(spark, *case_ids):
    return spark.createDataFrame([(n, 0, RUN, RUN, bytearray(f'{{"case_id": "{case}"}}', "utf-8"))
                                  for n, case in enumerate(case_ids)], MESSAGE)


def test_planned_hearings_parse_each_message_once(spark):
    spark.conf.set("spark.sql.maxToStringFields", 1000)
    landed = filings.landed_filings(messages(spark, "a", "a", "b"))
    found = versions.hearings_as_planned(booked(spark, ("a", 1, 1, 9, 10), ("c", 1, 1, 9, 10)),
                                         spark.createDataFrame([], CASE_REGISTER), landed)
    assert sorted((r.case_id, r.version_ts) for r in found.collect()) == [("a", RUN), ("c", None)]
    assert plan(found).count("VariantExpressionEvalUtils.parseJson") == 1
    spark.conf.unset("spark.sql.maxToStringFields")
