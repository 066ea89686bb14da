"""Secrets in texts: fixed patterns, and Markov models that tell random strings from identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that holds the secret, and the least length of that group.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]+"), 0, 24),
]
# Other strings that are judged by the models: long runs of the usual secret alphabet with letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.DOTALL)

# log-likelihood ratio per character above which a string counts as random
THRESHOLD = 0.5
CODES = 128


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, secret) of all pattern matches that are long enough, in order."""
    found = []
    for number, (_, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), number, match.end(), match.group(group)))
    return sorted(found)


def transitions(strings: list[str]) -> np.ndarray:
    """Counts of neighbouring characters; a string starts after character 0."""
    counts = np.zeros((CODES, CODES), np.int64)
    codes = np.frombuffer("".join("\0" + string for string in strings).encode("ascii"), np.uint8)
    inner = codes[1:] != 0
    np.add.at(counts, (codes[:-1][inner], codes[1:][inner]), 1)
    return counts


# Character classes of the random model and their members.
CLASSES = [range(48, 58), range(65, 91), range(97, 123), list(b"+/_=-")]


def random_model(counts: np.ndarray) -> np.ndarray:
    """log P(next | previous) for random strings.

    Too few secrets are seen to learn every pair, so transitions are learned between character
    classes and shared evenly within a class. Half of the model is evenly random, for kinds of
    secrets that were not seen.
    """
    member = np.full(CODES, len(CLASSES))
    for number, characters in enumerate(CLASSES):
        member[list(characters)] = number
    onehot = np.eye(len(CLASSES) + 1)[member]
    pooled = onehot.T @ counts @ onehot + 10 * onehot.sum(axis=0) / CODES
    learned = (pooled / pooled.sum(axis=1, keepdims=True) / onehot.sum(axis=0))[member][:, member]
    return np.log(0.5 * learned + 0.5 / sum(map(len, CLASSES)))


def identifier_model(counts: np.ndarray) -> np.ndarray:
    """log P(next | previous) for ordinary identifiers, smoothed towards each character's share."""
    share = counts.sum(axis=0) + 0.1
    share = share / share.sum()
    return np.log((counts + 500 * share) / (counts.sum(axis=1, keepdims=True) + 500))


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          sample_rows: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random strings against ordinary identifiers.

    The labelled samples come from about `sample_rows` documents, chosen by a hash of the id:
    secrets found by the fixed patterns are random strings, all other words of 8 and more
    characters are identifiers. Only counts of character pairs reach the driver.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, CODES, CODES), np.int64)
        for frame in frames:
            for text in frame["text"]:
                spans = pattern_spans(text)
                totals[0] += transitions([secret for *_, secret in spans if secret.isascii()])
                # what lies between the secrets
                ends = [0, *accumulate((end for _, _, end, _ in spans), max)]
                rest = " ".join(text[end:start] for end, start in zip(ends, [start for start, *_ in spans] + [len(text)], strict=True))
                totals[1] += transitions(IDENTIFIER.findall(rest))
        kind, previous, following = np.nonzero(totals)
        yield pd.DataFrame({"kind": kind, "previous": previous, "following": following, "n": totals[totals > 0]})

    share = min(1.0, sample_rows / max(1, documents.count()))
    rows = (documents.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
            .select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(count, "kind long, previous long, following long, n long")
            .groupBy("kind", "previous", "following").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, CODES, CODES))
    counts[rows["kind"], rows["previous"], rows["following"]] = rows["n"]
    return random_model(counts[0]) - identifier_model(counts[1])


def ratio(model: np.ndarray, string: str) -> float:
    """Mean log-likelihood ratio of a string's characters, over 0 if it looks random."""
    codes = np.frombuffer(b"\0" + string.encode("ascii"), np.uint8)
    return float(model[codes[:-1], codes[1:]].mean())


def secret_spans(text: str, model: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets: pattern matches, and other strings that look random."""
    found = [(start, number, end) for start, number, end, _ in pattern_spans(text)]
    # Both come in order of their starts: `ended` is the furthest end of the spans that start before the candidate ends.
    taken, place, ended = list(found), 0, 0
    for match in CANDIDATE.finditer(text):
        while place < len(taken) and taken[place][0] < match.end():
            ended = max(ended, taken[place][2])
            place += 1
        string = match.group()
        if ended <= match.start() and MIXED.match(string):
            if ratio(model, string) > threshold:
                found.append((match.start(), len(PATTERNS), match.end()))
    names = [kind for kind, *_ in PATTERNS] + ["random"]
    return [(names[number], start, end) for start, number, end in sorted(found)]


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model: np.ndarray | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """All secrets of every document, as `id_column` and spans array<struct<kind, start, end>>.

    Offsets count characters, ends are exclusive. Kinds: assign (a value given to a password-like
    name), access (cloud access keys), hex (long hexadecimal runs), and random: any other string of
    16 and more secret-like characters with letters and digits that the character models find more
    like a random string than an identifier. Spans of the first three kinds may overlap each other;
    random ones overlap none. NULL and empty texts have no spans. Without `model` one is trained on
    the same documents.
    """
    model = train(documents, id_column, text_column) if model is None else model

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[{"kind": kind, "start": start, "end": end} for kind, start, end in secret_spans(text, model, threshold)]
                     for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "spans": spans})

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(scan, "id long, spans array<struct<kind:string,start:int,end:int>>")
            .withColumnRenamed("id", id_column))
