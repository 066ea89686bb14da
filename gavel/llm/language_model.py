"""Word n-gram language model in Elias-Fano tries, trained and applied over a whole corpus."""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.chunk_exchange import answers, chunked, packed, unpacked, with_answers
from gavel.llm.text_blocks import Block, mix, text_blocks, words

CHUNK = 3072
SHARDS = 256
# The token that ends every document and stands before its first word.
END = mix(np.array([0x0E4D], np.uint64))[0]
# Share of the words seen after a context in the mixture with the unigram model.
CONTEXT_SHARE = 0.1
# What every word's count gives up for words that were never seen.
DISCOUNT = 0.5
# Steps of the quantised log10 values.
STEP = 1 / 4096

ZEROS_BEFORE = np.array([[bin(~byte & ((1 << bit) - 1)).count("1") for bit in range(9)] for byte in range(256)])
# Place of the n-th zero in a byte.
ZERO_PLACE = np.array([([bit for bit in range(8) if not byte >> bit & 1] + [8] * 8)[:8] for byte in range(256)])


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped temporary file, which goes with the last reference to it."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        array = np.memmap(file, values.dtype, "w+", shape=values.shape)
    array[:] = values
    return array


class EliasFano:
    """A non-decreasing sequence of 64-bit numbers: low bits as they are, high bits as a unary bit string."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        spare = int(values[-1]) // max(1, self.size) if self.size else 0
        # low parts take whole bytes, so that they can be mapped as arrays
        self.width = next(bits for bits in (8, 16, 32, 56) if spare >> bits == 0 or bits == 56)
        kind = {8: np.uint8, 16: np.uint16, 32: np.uint32, 56: np.uint64}[self.width]
        self.low = mapped((values & np.uint64((1 << self.width) - 1)).astype(kind))
        high = (values >> np.uint64(self.width)).astype(np.int64)
        self.top = int(high[-1]) if self.size else -1
        bits = np.zeros((self.size + self.top + 2 + 63) // 64 * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.bytes = mapped(np.packbits(bits, bitorder="little").reshape(-1, 8))
        self.zeros = mapped(np.r_[0, np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _after(self, high: np.ndarray) -> np.ndarray:
        """How many elements have a high part of at most `high`: the ones before the (high+1)-th zero."""
        word = np.searchsorted(self.zeros, high, side="right") - 1
        rest = high - self.zeros[word]
        own = self.bytes[word]
        counts = np.cumsum(ZEROS_BEFORE[own, 8], axis=1)
        byte = (counts <= rest[:, None]).sum(axis=1)
        rest = rest - np.where(byte > 0, counts[np.arange(len(byte)), byte - 1], 0)
        return word * 64 + byte * 8 + ZERO_PLACE[own[np.arange(len(byte)), byte], rest] - high

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first element that is at least each value; the size if there is none."""
        values = values.astype(np.uint64)
        if not self.size:
            return np.zeros(len(values), np.int64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        beyond = high > self.top
        high = np.minimum(high, self.top)
        begin = np.where(high > 0, self._after(np.maximum(high - 1, 0)), 0)
        end = self._after(high)
        low = values & np.uint64((1 << self.width) - 1)
        while (going := begin < end).any():
            middle = (begin + end) // 2
            less = self.low[np.minimum(middle, self.size - 1)] < low
            begin = np.where(going & less, middle + 1, begin)
            end = np.where(going & ~less, middle, end)
        return np.where(beyond, self.size, begin)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Elements by index, found by searching the zeros before them."""
        low, high = np.zeros(len(index), np.int64), np.full(len(index), self.top)
        while (going := low < high).any():
            middle = (low + high) // 2
            enough = self._after(middle) > index
            high = np.where(going & enough, middle, high)
            low = np.where(going & ~enough, middle + 1, low)
        return (low.astype(np.uint64) << np.uint64(self.width)) | self.low[index].astype(np.uint64)


def quantised(logs: np.ndarray) -> np.ndarray:
    """log10 values of at most 0 as 16-bit steps."""
    return mapped(np.minimum(np.rint(-logs / STEP), 65535).astype(np.uint16))


class Trie:
    """Two levels: words with their probabilities and back-off weights, and the words seen after each.

    Children are stored relative to their context, as context number times vocabulary size plus word
    number, which makes the whole level one rising sequence; `pointers` say where each context's
    children begin.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray,
                 total: int, distinct: int):
        self.size = len(hashes)
        # The discounted mass goes to unseen words in equal parts, taking it that there are as many of them as seen ones.
        share = np.where(counts > 0, counts - DISCOUNT, DISCOUNT if distinct else 1) / max(total, 1)
        self.words = EliasFano(hashes)
        self.unigrams = quantised(np.log10(share))
        self.backoffs = quantised(np.log10(np.where(counts > 0, 1 - CONTEXT_SHARE, 1)))
        self.children = EliasFano(pairs)
        context, word = np.divmod(pairs.astype(np.int64), max(1, self.size))
        self.pointers = EliasFano(np.searchsorted(context, np.arange(self.size + 1)))
        self.bigrams = quantised(np.log10(CONTEXT_SHARE * pair_counts / counts[context] + (1 - CONTEXT_SHARE) * share[word]))

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 P(word | context) for numbers of known words; backs off where the pair was never seen."""
        key = context * self.size + word
        place = self.children.successor(key)
        following = self.children.successor(key + 1)
        seen = following > place
        backed = self.unigrams[word].astype(np.int64) + self.backoffs[context]
        codes = np.where(seen, self.bigrams[np.minimum(place, max(0, self.children.size - 1))] if self.children.size else 0, backed)
        return codes * -STEP


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block with END after each document, the token before each, and offsets."""
    found = words(block, lower=True)
    count = np.diff(found.offsets)
    offsets = np.r_[0, np.cumsum(count + 1)]
    hashes = np.full(offsets[-1], END)
    hashes[np.arange(len(found.hashes)) + np.repeat(np.arange(len(count)), count)] = found.hashes
    return hashes, np.r_[END, hashes[:-1]], offsets


def pair_hashes(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes)


def learns(ids: np.ndarray, folds: int, fold: int) -> np.ndarray:
    """Whether each document may be learned from; the fold comes from the CRC-32 of its id as text."""
    return np.array([zlib.crc32(str(number).encode()) % folds != fold for number in ids.tolist()], bool)


def held_out(id_column: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """The same fold as a column: documents that the model never learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def counted(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order and the sum of their weights."""
    distinct, place = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct)).astype(np.int32)


def summed(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each request, the sum of the numbers that came with the same hash."""
    distinct, place = np.unique(hashes, return_inverse=True)
    return np.bincount(place, numbers, len(distinct)).astype(np.int64)[place]


def vocabulary_size(texts: DataFrame, folds: int, fold: int) -> tuple[int, int]:
    """Training tokens and distinct training tokens of the corpus.

    Each task sends its distinct hashes by their upper byte, and the shards count them.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, fresh, total = np.zeros(0, np.uint64), [], 0
        for block in text_blocks(batches):
            hashes, _, offsets = tokens(block)
            own = hashes[np.repeat(learns(block.ids, folds, fold), np.diff(offsets))]
            total += len(own)
            fresh.append(np.unique(own))
            if sum(map(len, fresh)) > 2_000_000:
                seen, fresh = np.unique(np.concatenate([seen, *fresh])), []
        seen = np.unique(np.concatenate([seen, *fresh]))
        parts = np.split(seen, np.searchsorted(seen, np.arange(1, SHARDS, dtype=np.uint64) << np.uint64(56)))
        yield pa.record_batch({"shard": pa.array(range(SHARDS), pa.int32()), "hashes": pa.array([packed(p) for p in parts], pa.binary()),
                               "total": pa.array([total] + [0] * (SHARDS - 1), pa.int64())})

    def count(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([unpacked(row, np.uint64) for row in table["hashes"].to_pylist()])
        return pa.table({"total": [sum(table["total"].to_pylist())], "different": [len(np.unique(hashes))]})

    row = (texts.mapInArrow(distinct, "shard int, hashes binary, total long").groupBy("shard")
           .applyInArrow(count, "total long, different long")
           .agg(F.sum("total").alias("total"), F.sum("different").alias("different")).first())
    return row["total"] or 0, row["different"] or 0


def score_corpus(documents: DataFrame, folds: int = 7, fold: int = 2, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Train on the documents outside one fold and score all of them.

    Returns one row per input row: `id_column`, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score. Both scores are log10 probabilities of the whole text with
    its end token: base_score by an add-one unigram model, score by the bigram model, which mixes
    the words seen after each context with a discounted unigram model. A word that was never seen counts
    as half an occurrence. Words are runs without white space
    with A-Z in lower case. NULL and empty texts consist of the end token; other columns are not
    read; rows without an id are left out,
    and rows that repeat an id are documents of their own.

    Counts cover the whole corpus. Every chunk of documents asks for the counts of the words and
    word pairs it contains, builds the trie of those, and searches it for each token.
    """
    chunks = chunked(documents, CHUNK, id_column, text_column)
    total, distinct = vocabulary_size(chunks.select("id", "text"), folds, fold)

    def ask(blocks: Iterator[Block]) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for block in blocks:
            hashes, before, offsets = tokens(block)
            weight = np.repeat(learns(block.ids, folds, fold), np.diff(offsets)).astype(float)
            parts += [counted(hashes, weight), counted(pair_hashes(before, hashes), weight)]
        return counted(np.concatenate([hashes for hashes, _ in parts]), np.concatenate([n for _, n in parts]))

    def use(blocks: Iterator[Block], counts: np.ndarray) -> pa.Table:
        parts = [(block.ids, *tokens(block)) for block in blocks]
        hashes, before = (np.concatenate([part[side] for part in parts]) for side in (1, 2))
        sizes = np.concatenate([np.diff(part[3]) for part in parts])
        vocabulary, word = np.unique(hashes, return_inverse=True)
        context = np.searchsorted(vocabulary, before)
        pairs, first, pair = np.unique(context * len(vocabulary) + word, return_index=True, return_inverse=True)
        pair_names = pair_hashes(before[first], hashes[first])
        asked = np.unique(np.concatenate([vocabulary, pair_names]))
        word_counts = counts[np.searchsorted(asked, vocabulary)]
        pair_counts = counts[np.searchsorted(asked, pair_names)]
        seen = pair_counts > 0
        trie = Trie(vocabulary, word_counts, pairs[seen], pair_counts[seen], total, distinct)
        logs = trie.log_probabilities(*np.divmod(pairs, len(vocabulary)))[pair]
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        base = np.log10((word_counts + 1) / (total + distinct + 1))[word]
        return pa.table({
            "id": np.concatenate([part[0] for part in parts]), "n_tokens": sizes,
            "n_known": np.add.reduceat((word_counts > 0).astype(np.int64)[word], starts),
            "train_tokens": np.full(len(sizes), total), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(logs, starts)})

    counts = answers(chunks, max(1, documents.count() // CHUNK), ask, summed)
    return (with_answers(chunks, counts, use, "id long, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double", np.int64).withColumnRenamed("id", id_column))
