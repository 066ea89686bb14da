"""Periodic runs against a plain scan of every lag. All texts are made up for the test."""

import random
import re
import time

import numpy as np

from gavel.llm import periodic_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs string, number int, kept_text string"


def plain_runs(found):
    """Every run by comparing all words at all lags; a stretch shown at two lags has the smaller period."""
    runs = {}
    for lag in range(1, len(found) // 2 + 1):
        at = 0
        while at + lag < len(found):
            end = at
            while end + lag < len(found) and found[end] == found[end + lag]:
                end += 1
            if end + lag - at >= max(12, 2 * lag):
                runs.setdefault((at, end + lag), lag)
            at = end + 1
    return sorted((begin, end - begin, lag) for (begin, end), lag in runs.items())


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \n", "word", "a " * 11, "a " * 12, "a\tb " * 6 + "a"]
    for size in (1, 2, 3, 6, 40):
        for _ in range(30):
            part = rng.choices("abcdefghijklmnopqrstuvwxyzäöüßABCDEFGHIJKLMN"[:size], k=rng.randint(1, 40))
            texts.append(" ".join((rng.choices("xyzab", k=rng.randint(0, 5)) + part * rng.randint(1, 6) + part[: rng.randint(0, 40)]) * rng.randint(1, 3)
                                  + rng.choices("xyzab", k=5)))
    fibonacci = ["a", "a b"]
    for _ in range(11):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return texts + fibonacci[-3:]


def test_runs_and_kept_words(spark):
    texts = dict(enumerate(made_up_texts()))
    rows = [(i, text, "own", 1, "own") for i, text in texts.items()] + [(None, "b " * 20, "", 1, ""), (3, "c " * 20, "", 1, "")]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = []
    for doc_id, text, *_ in rows:
        split = WORDS.findall(text or "")
        runs = plain_runs(split)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(word for k, word in enumerate(split) if k not in dropped)))
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], r.kept_text) for r in found), key=repr) == sorted(want, key=repr)
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_prose_falls_apart():
    rng = np.random.default_rng(1)
    prose = (rng.zipf(1.3, 50_000) % 20_000).astype(np.uint64)
    prose[20_000:20_090] = np.tile(np.arange(30_000, 30_030, dtype=np.uint64), 3)
    left = periodic_runs.segments(prose, np.array([0, len(prose)]))
    assert np.diff(left).sum() < 5_000
    assert any(begin <= 20_000 and 20_090 <= end for begin, end in left.tolist())


def test_very_long_repetitions_take_seconds():
    rng = np.random.default_rng(1)
    for tokens in (np.ones(1_000_000), rng.integers(0, 2, 300_000), np.tile(rng.integers(0, 9, 70_000), 4)):
        begun = time.monotonic()
        runs = periodic_runs.scan_lags(tokens.astype(np.uint64))
        assert time.monotonic() - begun < 60
        assert runs
