"""Toxicity of documents by multiple-instance learning over their sentences."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
PREFIXES = (4, 5, 6)
FAINT = 0.01
# Training goes over the sample in parts of about so many features, which bounds its working memory.
PART_FEATURES = 1 << 20


def sentences(text: str) -> list[str]:
    """Sentences and lines of a text, without empty ones."""
    return [part for part in SENTENCE_END.split(text) if part and not part.isspace()]


class Hasher:
    """Feature numbers of words: the word itself and its first letters, so that endings don't matter."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 50_000:
                self.known.clear()
            parts = {f"={word}"} | {word[:size] for size in PREFIXES if len(word) >= size}
            found = tuple(zlib.crc32(part.encode()) % FEATURES for part in parts)
            self.known[word] = found
        return found


def bag(text: str, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's sentences end to end, and the number of features of each sentence."""
    features, sizes = [], []
    for sentence in sentences(text):
        own = {number for word in set(WORD.findall(sentence.lower())) for number in hasher(word)}
        features.extend(own)
        sizes.append(len(own))
    return np.array(features, np.int32), np.array(sizes, np.int32)


def noisy_or(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each sentence, and of each document that at least one sentence is toxic.

    `weights` ends with the bias; `offsets` cuts the sentences into documents. Sentences without features
    are never toxic.
    """
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    logits = np.bincount(sentence_of, weights[features], len(sizes)) + weights[-1]
    single = np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))), 0)
    clean = np.r_[0.0, np.cumsum(np.log1p(-single))]
    return single, -np.expm1(clean[offsets[1:]] - clean[offsets[:-1]])


def judged(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float]:
    """Probability of each sentence of a document, and of the document.

    A sentence without any weighted feature is not toxic. In the noisy-or a sentence counts in full if it is
    likely toxic and hardly if it is far below `FAINT`, so that many ordinary sentences do not add up to a toxic text.
    """
    single, _ = noisy_or(weights, features, sizes, np.array([0, len(sizes)]))
    evidence = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[features] != 0, len(sizes))
    single = np.where(evidence > 0, single, 0)
    return single, float(-np.expm1(np.log1p(-single**2 * (1 + FAINT) / (single + FAINT)).sum()))


def _parts(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, useful: np.ndarray
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Useful features, sentence sizes, sentences of each document and labels of neighbouring documents."""
    group, held = [], 0
    for place, (own, sizes) in enumerate(bags):
        kept = useful[own]
        group.append((own[kept], np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes)).astype(np.int32)))
        held += len(group[-1][0])
        if held >= PART_FEATURES or place == len(bags) - 1:
            features, sizes = (np.concatenate([part[side] for part in group]) for side in (0, 1))
            yield features, sizes, np.array([len(part[1]) for part in group]), labels[place + 1 - len(group) : place + 1]
            group, held = [], 0


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150, rate: float = 0.1,
        penalty: float = 3e-4, least_documents: int = 10) -> np.ndarray:
    """Weights of the sentence model that best explain the document labels through the noisy-or.

    Only documents have labels; the gradient of a document's likelihood goes to its sentences by how
    likely each of them is the toxic one. Both classes weigh the same. Features of fewer than
    `least_documents` documents stay out, and `penalty` (L1) keeps only weights that earn their place.
    """
    seen = np.zeros(FEATURES, np.int64)
    for own, _ in bags:
        seen[np.unique(own)] += 1
    parts = list(_parts(bags, labels, seen >= least_documents))
    balance = np.array([0.5 / max(1, (1 - labels).sum()), 0.5 / max(1, labels.sum())])
    weights = np.zeros(FEATURES + 1)
    weights[-1] = -4.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = np.zeros_like(weights)
        for features, sizes, sentences_of, marks in parts:
            single, document = noisy_or(weights, features, sizes, np.r_[0, np.cumsum(sentences_of)])
            document = np.clip(document, 1e-6, 1)
            # d loss / d logit of a sentence: p * (1 - y / P(document))
            pull = single * np.repeat((1 - marks / document) * balance[marks], sentences_of)
            gradient += np.bincount(features, np.repeat(pull, sizes), FEATURES + 1)
            gradient[-1] += pull.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - (pace * penalty)[:-1], 0)
    return weights


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_rows: int = 6000, sample_bytes: int = 32 << 20) -> np.ndarray:
    """Train on at most about `sample_rows` labelled documents with together at most `sample_bytes` of text.

    Half of the sample is taken from each class, chosen by a hash of the id; beyond `sample_bytes` its longest
    texts are left out. `labels` has
    `id_column` and `label_column` (0 or 1; NULL labels are not used). Without documents of both
    classes the model scores everything zero.
    """
    labelled = (labels.where(F.col(label_column).isin(0, 1))
                .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label")))
    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    share = F.lit(0)
    for label, total in totals.items():
        share = F.when(F.col("label") == label, int(min(1.0, sample_rows / 2 / total) * (1 << 30))).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = F.octet_length("text")
    shorter = Window.orderBy(size, "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = (texts.where(size <= sample_bytes).join(F.broadcast(sample), "id")
            .withColumn("bytes", F.sum(size).over(shorter)).where(F.col("bytes") <= sample_bytes)
            .select("id", "label", "text").orderBy("id").toPandas())
    if rows["label"].nunique() < 2:
        return np.r_[np.zeros(FEATURES), -8.0]
    hasher = Hasher()
    return fit([bag(text, hasher) for text in rows["text"]], rows["label"].to_numpy())


def scorer(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from text to (score, worst_sentence, worst_score)."""

    @F.pandas_udf("score double, worst_sentence string, worst_score double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for column in texts:
            rows = []
            for text in column:
                features, sizes = bag(text, hasher)
                if not len(features):
                    rows.append((0.0, None, None))
                    continue
                single, document = judged(weights, features, sizes)
                rows.append((document, sentences(text)[int(single.argmax())], float(single.max())))
            yield pd.DataFrame(rows, columns=["score", "worst_sentence", "worst_score"])

    return lambda text: score(F.coalesce(text, F.lit("")))


def score_documents(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """Score every whole text and locate its worst sentence.

    Returns one row per input row: `id_column`, score (0 to 1, the chance that any sentence is
    toxic), worst_sentence and worst_score. Texts that are NULL, empty or without words score 0
    and have no worst sentence.
    """
    return (documents.select(id_column, scorer(weights)(F.col(text_column)).alias("found"))
            .select(id_column, "found.*"))


def keep_clean(documents: DataFrame, weights: np.ndarray, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score under `limit`, with all their columns."""
    return documents.where(scorer(weights)(F.col(text_column))["score"] < limit)


def held_out(id_column: Column | str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
