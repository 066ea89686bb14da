"""Integrity checks find planted violations and nothing else."""

from __future__ import annotations

import datetime as dt

from gavel.operators import integrity
from gavel.schemas import TABLES


def _tables(spark):
    """Made-up registers for the test, with one planted violation of each kind."""
    d = dt.date(2026, 1, 5)
    rows = {
        "courts": [(1, "One", None, "District", None), (1, "One again", None, "District", None),
                   (2, None, None, "High", None), (3, "x" * 101, None, "Family", None)],
        "judges": [(1, "A", None, None), (2, "B", None, None)],
        "case_types": [(1, "Civil Suit"), (2, "Civil Suit"), (3, None), (4, None)],
        "court_holidays": [(d, "Founders Day")],
        "judge_leave": [(1, d, None), (7, d, "Personal")],
        "lawyers": [(1, "L", None, "Advocate"), (2, "M", None, "Advocate"), (3, "N", "BAR/1", None),
                    (4, "O", "BAR/1", None)],
        "case_lawyers": [("K1", 1, d, None), ("K9", 5, d, None)],
        "case_register": [("K1", "C1", d, 1, 1, True, 0.1, 0.1, "Pending", 1, 0, None),
                          ("K2", "C1", d, 9, 8, True, 0.1, 0.1, "Pending", 1, 0, "K404")],
        "hearing_log": [("K1", 1, 1, d, "09:00:00", "10:00:00", "Heard", dt.datetime(2026, 1, 1)),
                        ("K3", 3, 2, d, None, None, None, dt.datetime(2026, 1, 1))],
        "filing_messages": [(1, 0, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), b"{}")],
    }
    return {name: spark.createDataFrame(data, TABLES[name]) for name, data in rows.items()}


def test_check_unique_finds_planted_duplicates(spark):
    got = {tuple(r) for r in integrity.check_unique(_tables(spark)).collect()}
    assert got == {("courts", "court_id", "1", 2), ("case_types", "type_name", "Civil Suit", 2),
                   ("lawyers", "bar_registration_number", "BAR/1", 2), ("case_register", "case_number", "C1", 2)}


def test_check_foreign_keys_finds_planted_orphans(spark):
    got = {tuple(r) for r in integrity.check_foreign_keys(_tables(spark)).collect()}
    assert got == {("case_register", "case_type_id", "9", 1), ("case_register", "court_id", "8", 1),
                   ("case_register", "parent_case_id", "K404", 1), ("judge_leave", "judge_id", "7", 1),
                   ("case_lawyers", "case_id", "K9", 1), ("case_lawyers", "lawyer_id", "5", 1),
                   ("hearing_log", "case_id", "K3", 1), ("hearing_log", "judge_id", "3", 1)}


def test_check_columns_finds_planted_gaps(spark):
    got = {tuple(r) for r in integrity.check_columns(_tables(spark)).collect()}
    assert got == {("courts", "court_name", "required", 1), ("courts", "court_name", "max_length", 1)}
