"""Reconciliation of the written case and schedule stores with what should be in them.

Each rule compares aggregated tables: values are counted before they meet their parents, and expected and
stored rows are set off against each other in one aggregate, so frequent values cost one row a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.intake import explode_parties

LOGGED = ["case_id", "judge_id", "court_id", "scheduled_date", "start_time", "end_time", "created_at"]


def _broken_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in key])
    return (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(missing | (F.col("n") > 1))
            .agg(F.sum("n").alias("violations")))


def _orphans(rows: DataFrame, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose value, if not NULL, no parent has."""
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (values.join(parents.select(F.col(parent_key).alias("value")), "value", "left_anti")
            .agg(F.sum("n").alias("violations")))


def _lost(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Expected rows that are not stored, counting repeats; NULLs equal each other."""
    both = (expected.withColumn("n", F.lit(1)).unionByName(stored.select(*expected.columns).withColumn("n", F.lit(-1)))
            .groupBy(*expected.columns).agg(F.sum("n").alias("n")))
    return both.where("n > 0").agg(F.sum("n").alias("violations"))


def check_written_stores(cases: DataFrame, parties: DataFrame, case_parties: DataFrame, schedule_log: DataFrame,
                         landed: DataFrame, schedule: DataFrame, judges: DataFrame, courts: DataFrame) -> DataFrame:
    """store_table, rule, row_count (rows of that store) and violations, one row for each rule, broken or not.

    'key': rows whose key is NULL or repeated. A column: rows whose value has no parent. 'complete': rows that
    the landed filings or the planned schedule have and the store lacks. The parties of a filing are looked up
    through its case and its links, so parties without a link count as lost too.
    """
    filing = ["ingest_date", "case_id"]
    party = [*filing, "full_name", "party_type"]
    linked = (cases.select("case_key", *filing).join(case_parties.distinct(), "case_key").join(parties, "party_key").select(*party))
    rules = {
        ("Case", "key"): (cases, _broken_keys(cases, ["case_key"])),
        ("Case", "complete"): (cases, _lost(landed.select(*filing), cases)),
        ("Party", "key"): (parties, _broken_keys(parties, ["party_key"])),
        ("Party", "complete"): (parties, _lost(explode_parties(landed).select(*party), linked)),
        ("Case_Parties", "key"): (case_parties, _broken_keys(case_parties, ["case_key", "party_key"])),
        ("Case_Parties", "case_key"): (case_parties, _orphans(case_parties, "case_key", cases, "case_key")),
        ("Case_Parties", "party_key"): (case_parties, _orphans(case_parties, "party_key", parties, "party_key")),
        ("Schedule_Log", "key"): (schedule_log, _broken_keys(schedule_log, ["schedule_id"])),
        ("Schedule_Log", "case_id"): (schedule_log, _orphans(schedule_log, "case_id", cases, "case_id")),
        ("Schedule_Log", "judge_id"): (schedule_log, _orphans(schedule_log, "judge_id", judges, "judge_id")),
        ("Schedule_Log", "court_id"): (schedule_log, _orphans(schedule_log, "court_id", courts, "court_id")),
        ("Schedule_Log", "complete"): (schedule_log, _lost(schedule.select(*LOGGED), schedule_log)),
    }
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(table).alias("store_table"), F.lit(rule).alias("rule"),
                     store.agg(F.count(F.lit(1))).scalar().alias("row_count"),
                     F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
        for (table, rule), (store, found) in rules.items()])
