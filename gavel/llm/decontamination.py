"""Benchmark passages in training documents, found by winnowed fingerprints.

A passage is a window of ten consecutive words of a benchmark item; a shorter item is one window. Of the
five-word hashes inside a window only the smallest is kept, its fingerprint. A document that holds the
window holds the same five words with the same neighbours, so it keeps the same fingerprint there: no
shared window is missed. Fingerprints of both sides meet in a bit table of fixed size, which spares the
documents a shuffle; around each hit the words themselves are then joined with those of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import stored
from gavel.llm.text_blocks import Block, Words, prefix_sums, run_hashes, text_blocks, words

WINDOW_WORDS = 10
GRAM_WORDS = 5
# The table of benchmark fingerprints: 4 MiB, whatever the size of the benchmark.
TABLE_BITS = 25
OUTPUT_ROWS = 50_000

# Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z.
PLAIN = np.full(256, 0x20, np.uint8)
for _kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    PLAIN[list(_kept)] = _kept
PLAIN[0x41:0x5B] = range(0x61, 0x7B)


def _windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of each window of `size` words that lies in one document."""
    gram = min(GRAM_WORDS, size)
    starts = np.arange(len(hashes) - gram + 1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    grams = run_hashes(prefix_sums(hashes), starts, starts + gram)
    count = len(hashes) - size + 1
    if count <= 0:
        return starts[:0], grams[:0]
    least = grams[:count].copy()
    for shift in range(1, size - gram + 1):
        np.minimum(least, grams[shift : shift + count], out=least)
    starts = starts[:count]
    ends = offsets[np.searchsorted(offsets, starts, side="right")]
    inside = starts + size <= ends
    return starts[inside], least[inside]


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block, Words]]:
    """Blocks of texts with their words, and the rows of each block."""
    for batch in batches:
        first = 0
        for block in text_blocks([batch]):
            block = block._replace(data=PLAIN[block.data])
            yield batch.slice(first, len(block.ids)), block, words(block)
            first += len(block.ids)


def _phrase(block: Block, found: Words, start: int, size: int) -> str:
    """The words of a window, joined by one space."""
    places = zip(found.starts[start : start + size].tolist(), found.ends[start : start + size].tolist(), strict=True)
    return " ".join(block.data[begin:end].tobytes().decode() for begin, end in places)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct item_id (as text), phrase, size and fingerprint of the windows of all items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block, found in _texts(batches):
            item_ids = rows.column("item_id").to_pylist()
            lengths = np.minimum(np.diff(found.offsets), WINDOW_WORDS)
            for size in set(lengths.tolist()) - {0}:
                starts, prints = _windows(found.hashes, found.offsets, size)
                owner = np.searchsorted(found.offsets, starts, side="right") - 1
                own = lengths[owner] == size
                if own.any():
                    yield pa.RecordBatch.from_pydict({
                        "item_id": pa.array([item_ids[item] for item in owner[own]], pa.string()),
                        "phrase": [_phrase(block, found, start, size) for start in starts[own]],
                        "size": np.full(own.sum(), size), "fingerprint": prints[own].astype(np.int64)})

    texts = items.where("text IS NOT NULL").select(F.lit(0).cast("long").alias("number"), "text", F.col("item_id").cast("string"))
    return stored(texts.mapInArrow(cut, "item_id string, phrase string, size long, fingerprint long").distinct(), "benchmark")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """A table of fixed size with one bit set for the lowest bits of each benchmark fingerprint."""
    place = F.col("fingerprint").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)).cast("int"))
    rows = windows.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return table


def _candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each document (row, doc_id, n_words) and for each of its windows whose fingerprint the benchmark may
    have (row, start, size, fingerprint, phrase)."""
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    shared = documents.sparkSession.sparkContext.broadcast(_bit_table(windows))
    schema = pa.schema([(name, pa.int64()) for name in ("row", "doc_id", "n_words", "start", "size", "fingerprint")] + [("phrase", pa.string())])

    def packed(count: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns
                                           else pa.nulls(count, field.type) for field in schema], schema=schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for rows, block, found in _texts(batches):
            yield packed(len(block.ids), row=block.ids, doc_id=rows.column("doc_id"), n_words=np.diff(found.offsets))
            for size in sizes:
                starts, prints = _windows(found.hashes, found.offsets, size)
                place = prints & np.uint64((1 << TABLE_BITS) - 1)
                hits = np.flatnonzero(table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                for first in range(0, len(hits), OUTPUT_ROWS):
                    part = hits[first : first + OUTPUT_ROWS]
                    owner = np.searchsorted(found.offsets, starts[part], side="right") - 1
                    yield packed(len(part), row=block.ids[owner], start=starts[part] - found.offsets[owner],
                                 size=np.full(len(part), size), fingerprint=prints[part].astype(np.int64),
                                 phrase=[_phrase(block, found, start, size) for start in starts[part]])

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                             F.col("doc_id").cast("long").alias("doc_id"))
    return texts.mapInArrow(scan, "row long, doc_id long, n_words long, start long, size long, fingerprint long, phrase string")


def find_benchmark_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    `documents` has doc_id and text, `items` has item_id and text; other columns are ignored. Returns one row per
    document row: doc_id, n_words, n_hit (words inside a benchmark window) and item_ids (the items that have such
    windows: distinct ids as text, sorted). NULL texts have no words. Documents that share an id, or have none, are
    judged row by row. Items without an id mark words but are not listed. Without items nothing is hit.
    """
    windows = benchmark_windows(items)
    found = stored(_candidates(documents, windows), "passages")
    hits = found.where("phrase IS NOT NULL").join(windows.select("fingerprint", "phrase").distinct(), ["fingerprint", "phrase"], "left_semi")
    # Windows overlap: each adds the words after the furthest end of those before it.
    earlier = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    counts = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    listed = (hits.select("row", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
              .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (found.where("n_words IS NOT NULL").select("row", "doc_id", "n_words").join(counts.join(listed, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
