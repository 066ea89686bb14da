"""Families of cases against a plain search over their links."""

from __future__ import annotations

import datetime as dt
import random

from gavel.operators.families import case_families
from gavel.schemas import TABLES


def test_families_of_cases(spark):
    rng = random.Random(5)
    parents = {"a": "a", "b": "x", "c": "x", "d": "c", "alone": None, "r1": "r2", "r2": "r3", "r3": "r1", "r0": "r2"}
    parents |= {f"chain{n:03}": f"chain{(n * 7 + 7) % 300:03}" if n != 5 else None for n in range(300)}
    parents |= {f"s{n}": rng.choice([None, f"s{rng.randrange(400)}", f"gone{rng.randrange(50)}"]) for n in range(300)}
    filed = {case: rng.choice([None, dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(300))]) for case in parents}
    fields = TABLES["case_register"]
    rows = [{"case_id": case, "parent_case_id": parent, "filing_date": filed[case]} for case, parent in parents.items()]
    cases = spark.createDataFrame([tuple(row.get(name) for name in fields.fieldNames()) for row in rows], fields)

    links: dict[str, set[str]] = {case: set() for case in parents}
    for case, parent in parents.items():
        if parent:
            links[case].add(parent)
            links.setdefault(parent, set()).add(case)
    expected = {}
    for case in parents:
        reached, fresh = {case}, [case]
        while fresh:
            fresh = [other for node in fresh for other in links[node] if other not in reached and not reached.add(other)]
        family = reached & parents.keys()
        expected[case] = (min(family), len(family), min(filter(None, map(filed.get, family)), default=None))
    found = case_families(cases).collect()
    assert len(found) == len(parents)
    assert {row.case_id: tuple(row[1:]) for row in found} == expected
    assert expected["d"][:2] == ("b", 3) and expected["a"][:2] == ("a", 1)
    assert case_families(cases.limit(0)).isEmpty()
