"""Stretches of a text that repeat with a fixed period: pasted loops, stuck generators, filler.

A run is a stretch of words that repeats every `period` words at least twice over. Each of its words
occurs at least twice in it, so a word that occurs once in a segment cannot be part of any run there:
such words split the segment, which makes other words rare in their parts, until nothing more splits.
Ordinary prose falls apart in a few rounds. The segments left are scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text_blocks import prefix_sums, run_hashes, text_blocks, words

MIN_WORDS = 12
# Comparisons of one step of the lag scan.
STEP = 1 << 17


def segments(tokens: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start and end of the segments that may hold runs; `offsets` bounds the documents.

    Splitting goes on while a round still drops a hundredth of the words: what little is left to drop
    costs the lag scan less than another round, and it finds the same runs.
    """
    place = np.arange(len(tokens))
    segment = np.searchsorted(offsets, place, side="right")
    while len(place):
        # A word's number within its segment: sort by both, then count equal neighbours.
        order = np.lexsort((tokens[place], segment))
        key, owner = tokens[place][order], segment[order]
        same = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
        often = np.zeros(len(place), bool)
        often[order] = np.r_[same, False] | np.r_[False, same]
        held, owner = place[often], segment[often]
        begins = np.r_[True, (np.diff(held) > 1) | (np.diff(owner) > 0)] if len(held) else np.zeros(0, bool)
        number = np.cumsum(begins)
        long = np.bincount(number, minlength=1)[number] >= min_words
        dropped = len(place) - np.count_nonzero(long)
        place, segment = held[long], number[long]
        if dropped * 100 <= len(place):
            break
    cuts = np.flatnonzero(np.diff(segment)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(place)]
    return np.stack([place[starts], place[ends - 1] + 1], axis=1) if len(place) else np.zeros((0, 2), np.int64)


def _same_ahead(tokens: np.ndarray, at: int, lag: int) -> int:
    """How many words from `at` on equal the words `lag` later."""
    begin, size = at, 64
    while begin + lag < len(tokens):
        end = min(begin + size, len(tokens) - lag)
        differ = tokens[begin:end] != tokens[begin + lag : end + lag]
        if differ.any():
            return begin + int(differ.argmax()) - at
        begin, size = end, size * 2
    return begin - at


def scan_lags(tokens: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period), by start and period.

    At lag q a run shows as at least max(q, min_words - q) neighbouring words that equal those q later.
    However it lies, that stretch covers a whole block of half its length, so one hash comparison a block
    finds it, and all lags together take n log n comparisons. Blocks inside a known run of a much shorter
    period only show that run again.
    """
    total, found, waiting = len(tokens), {}, []
    sums, backwards = prefix_sums(tokens), tokens[::-1]
    reach = np.zeros(total + 1, np.int64)  # by word: the furthest end of known runs with short periods around it
    lag = 1
    while 2 * lag <= total:
        # Lags up to the next with about STEP blocks, at most twice the first.
        last, blocks = lag, 0
        while 2 * last <= total and last < 2 * lag and blocks < STEP:
            blocks += total // ((max(last, min_words - last) + 1) // 2)
            last += 1
        lags = np.arange(lag, last)
        size = (np.maximum(lags, min_words - lags) + 1) // 2
        count = np.maximum((total - lags) // size, 0)
        lags, size = np.repeat(lags, count), np.repeat(size, count)
        start = (np.arange(len(lags)) - np.repeat(np.cumsum(count) - count, count)) * size
        for begin, end, period in [run for run in waiting if 2 * run[2] <= lag]:
            np.maximum(reach[begin:end], end, out=reach[begin:end])
        waiting = [run for run in waiting if 2 * run[2] > lag]
        new = np.flatnonzero(reach[start] < start + lags + size)
        lags, size, start = lags[new], size[new], start[new]
        equal = run_hashes(sums, start, start + size) == run_hashes(sums, start + lags, start + lags + size)
        passed = (0, 0)
        for q, x in zip(lags[equal].tolist(), start[equal].tolist(), strict=True):
            if passed[0] == q and x < passed[1]:
                continue  # the run that this block belongs to has just been measured
            end = x + _same_ahead(tokens, x, q)
            begin = x - _same_ahead(backwards, total - x - q, q)
            passed = (q, end)
            run = begin, end + q
            if end - begin >= max(q, min_words - q) and run not in found:
                found[run] = q
                waiting.append((*run, q))
        lag = last
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Periodic runs of every text and the text without their repetitions.

    A run is a stretch of consecutive words with smallest period q, at least max(min_words, 2 q) words long,
    that cannot be extended with that period. `documents` has doc_id and text; other columns are ignored. Returns one row per row:
    doc_id, runs (array of start, length, period in words, by start, then period) and kept_text: the words outside
    runs or in the first period of each run they belong to, joined by one space. NULL and empty texts have no words.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, first = batch.column("doc_id"), 0
            for block in text_blocks([batch]):
                found = words(block)
                runs = [[] for _ in block.ids]
                kept = np.ones(len(found.starts), bool)
                for begin, end in segments(found.hashes, found.offsets, min_words).tolist():
                    owner = int(np.searchsorted(found.offsets, begin, side="right")) - 1
                    for start, length, period in scan_lags(found.hashes[begin:end], min_words):
                        runs[owner].append({"start": begin + start - int(found.offsets[owner]), "length": length, "period": period})
                        kept[begin + start + period : begin + start + length] = False
                texts = []
                for begin, end in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
                    places = np.flatnonzero(kept[begin:end]) + begin
                    texts.append(b" ".join([block.data[a:b].tobytes() for a, b in zip(found.starts[places].tolist(), found.ends[places].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(first, len(block.ids)), pa.array(runs, run_type), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "kept_text"])
                first += len(block.ids)

    rows = documents.select(F.lit(0).cast("long").alias("number"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept_text string")
