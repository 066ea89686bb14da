"""The filing decoder against a plain-Python reading of the same rules, on generated messages
with odd field types, escapes and corrupted values."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from gavel.schemas import FILING_SCALARS, MESSAGE
from gavel.sources import filings

from .compare import rows_of, spark_rows

INT_FIELDS = {n for n, t in FILING_SCALARS if t.simpleString() == "int"}
DOUBLE_FIELDS = {n for n, t in FILING_SCALARS if t.simpleString() == "double"}


def _odd_value(rng: random.Random):
    return rng.choice([None, "3", "0.45", "true", "", "xé\n\"q\"", 7, -3, 2 ** 40, 3.5, 0.25, True, False,
                       [], [1, 2], {"a": 1}, "2025-01-31", "31/01/2025", "2025-02-30",
                       "2025-12-31T12:05:11.733561Z", "2025-12-31T12:05:11.5+05:30", "2025-12-31T12:05:11"])


def _message(rng: random.Random, i: int) -> bytes:
    """A made-up message for the test: mostly well-formed filings with random odd fields, plus
    deliberately corrupted values."""
    kind = rng.random()
    if kind < 0.04:
        return b"\xff\xfe{}"
    if kind < 0.08:
        return rng.choice([b"", b"not a filing", b'{"case_id": "k', b"[1, 2]", b'"text"', b"42"])
    body = {}
    for name, dtype in FILING_SCALARS:
        if rng.random() < 0.1:
            continue
        body[name] = _odd_value(rng) if rng.random() < 0.4 else _typical(rng, name, dtype.simpleString(), i)
    if rng.random() < 0.9:
        body["parties"] = [{"party_id": rng.choice([1, "2", None, 3.0]), "full_name": rng.choice(["A b", " ÇA ", 5]),
                            "party_type": "Plaintiff"} for _ in range(rng.randint(0, 3))]
    if rng.random() < 0.9:
        body["documents"] = [{"doc_id": f"d{i}", "document_type": rng.choice(["Affidavit", None]),
                              "content": "x" * rng.randint(0, 3000), "version": rng.choice([1, "1"]),
                              "uploaded_at": rng.choice(["2026-01-02T03:04:05.123456Z", "2026-01-02T03:04:05",
                                                         "2026-01-02T08:34:05.000001+05:30", 17, None])}
                             for _ in range(rng.randint(0, 2))]
    if rng.random() < 0.1:
        body["extra_field"] = {"nested": True}
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    return text.encode("utf-8")


def _typical(rng, name, kind, i):
    if name == "case_id":
        return rng.choice([f"case-{i % 50}", ""])
    if kind == "string":
        return f"{name}-{rng.randint(0, 9)}"
    if kind == "int":
        return rng.randint(-2, 100)
    if kind == "double":
        return round(rng.random(), 2)
    if kind == "boolean":
        return rng.random() < 0.5
    return "2025-%02d-%02d" % (rng.randint(1, 12), rng.randint(1, 28))


def _typed(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "int":
        ok = isinstance(value, int) and not isinstance(value, bool) and -2 ** 31 <= value < 2 ** 31
        return value if ok else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if kind == "date":
        if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return None
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    if kind == "timestamp":
        if not isinstance(value, str):
            return None
        t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    raise ValueError(kind)


def _struct_list(value, fields):
    if not isinstance(value, list):
        return None
    out = []
    for e in value:
        e = e if isinstance(e, dict) else {}
        out.append(tuple(_typed(e.get(n), k) for n, k in fields))
    return out


PARTY_FIELDS = [("party_id", "int"), ("full_name", "string"), ("party_type", "string")]
DOCUMENT_FIELDS = [("doc_id", "string"), ("document_type", "string"), ("content", "string"), ("version", "int"),
                   ("uploaded_at", "timestamp")]


def decode_in_python(seq, ts, raw):
    """(msg_seq, ingest_ts, ingest_date, is_valid, 14 filing fields) for one message."""
    nulls = (None,) * 14
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return (seq, ts, ts.date(), False) + nulls
    if not isinstance(obj, dict) or not isinstance(obj.get("case_id"), str) or obj["case_id"] == "":
        return (seq, ts, ts.date(), False) + nulls
    scalars = tuple(_typed(obj.get(n), t.simpleString()) for n, t in FILING_SCALARS)
    return (seq, ts, ts.date(), True) + scalars + (_struct_list(obj.get("parties"), PARTY_FIELDS),
                                                 _struct_list(obj.get("documents"), DOCUMENT_FIELDS))


def test_decoder_matches_python_rules(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 23, 0, 0)
    rows = [(i, i % 3, base, base + dt.timedelta(minutes=37 * i), _message(rng, i)) for i in range(400)]
    messages = spark.createDataFrame(rows, MESSAGE)
    got = spark_rows(filings.decode_messages(messages))
    want = rows_of(decode_in_python(seq, ts, raw) for seq, _p, _pr, ts, raw in rows)
    assert got == want
    landed = filings.landed_filings(messages).collect()
    valid = [r for r in rows if decode_in_python(r[0], r[3], r[4])[3]]
    firsts = {}
    for r in valid:
        key = (r[3].date(), json.loads(r[4].decode())["case_id"])
        firsts.setdefault(key, r[0])
    assert sorted(r.msg_seq for r in landed) == sorted(firsts.values())
