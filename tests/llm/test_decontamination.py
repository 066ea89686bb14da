"""Benchmark passages in documents against a plain search for every window. All texts are made up for the test."""

import random
import re

import pytest

from gavel.llm import decontamination

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {value: value + 32 for value in range(65, 91)}
DOCUMENTS = "doc_id long, text string, row long, phrase string, item_id string"
ITEMS = "item_id long, text string, doc_id long, fingerprint int"


def split(text):
    return WORDS.findall((text or "").translate(UPPER))


def expected(text, items):
    found, hit, seen = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(len(own), 10)
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(found) - size + 1):
            if tuple(found[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                seen.add(item_id)
    return len(found), len(hit), sorted(str(item_id) for item_id in seen if item_id is not None)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcÉß3", k=rng.randint(1, 5))) for _ in range(300)]
    def text(low, high):
        return "".join(word + rng.choice([" ", " ", ", ", "-", "\x00", "\n"]) for word in rng.choices(vocabulary, k=rng.randint(low, high)))
    items = [(n, text(8, 40)) for n in range(30)]
    items += [(30, items[0][1]), (31, None), (32, ""), (33, "!?"), (34, "Zebra, crossing"), (None, text(20, 20)), (5, text(12, 12)),
              (35, "xx " * 25), (36, text(6, 6)), (37, text(3, 3))]
    documents = [text(0, 200) for _ in range(30)]
    for _, item in items:
        pieces = (item or "").split(" ")
        cut = rng.randint(0, 3)
        documents.append(f"{text(0, 9)} {' '.join(pieces[cut:]).upper()} {text(0, 9)}")
    documents += [None, "", "zebra CROSSING", "crossing zebra", "xx " * 9, "xx " * 5000, items[3][1] * 300]
    return items, [(n if n % 9 else None, document) for n, document in enumerate(documents)] + [(1, "zebra crossing"), (1, "none")]


def test_every_shared_window_is_found(spark, made_up):
    items, documents = made_up
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame([(*row, 1, "own", "own") for row in documents], DOCUMENTS).repartition(4),
        spark.createDataFrame([(*row, 1, 1) for row in items], ITEMS))
    want = [(doc_id, *expected(text, items)) for doc_id, text in documents]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_empty_tables(spark, made_up):
    documents = spark.createDataFrame([(1, "some words here", 1, "", "")], DOCUMENTS)
    assert [tuple(r) for r in decontamination.find_benchmark_passages(documents, spark.createDataFrame([], ITEMS)).collect()] == [(1, 3, 0, [])]
    items = spark.createDataFrame([(1, "some words", 1, 1)], ITEMS)
    assert decontamination.find_benchmark_passages(documents.limit(0), items).isEmpty()
