"""Remove strings that occur more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.chunk_exchange import Asked, answers, chunk_blocks, chunked, packed, unpacked, with_answers
from gavel.llm.text_blocks import Block, prefix_sums, run_hashes

LENGTH = 200
ANCHOR = 40
CHUNK = 2048
# An anchor that stands in more places is crowded: its windows are compared one by one, not in one shard.
CROWD = 2048
# Ends each string of a shard; no UTF-8 text has this byte.
END = 0xFF


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of `text`, sorted by at least the first `depth` bytes.

    Two-stage sorting: only suffixes smaller than their successor are compared directly. The others
    follow from a scan of the buckets of first bytes in rising order: the suffix before each sorted
    one, if its first byte makes it larger, is the next of its own bucket.
    """
    size = len(text)
    place = np.arange(size)
    # a suffix compares to its successor as its first byte does to the next different one
    change = np.append(text[:-1] != text[1:], True)
    following = np.minimum.accumulate(np.where(change, place, size)[::-1])[::-1]
    smaller = np.append(text, 0)[following + 1] > text
    smaller[following == size - 1] = False
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(strings.view(f"S{depth}").ravel(), kind="stable")]
    first = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size:
        induced[text[-1]].append(np.array([size - 1]))
    ordered = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)):
        wave = np.concatenate(induced[byte]) if induced[byte] else place[:0]
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket = np.concatenate([*bucket, direct[first[byte] : first[byte + 1]]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.searchsorted(text[before], np.arange(257))
        for larger in np.flatnonzero(np.diff(cuts)):
            induced[larger].append(before[cuts[larger] : cuts[larger + 1]])
    return np.concatenate(ordered) if ordered else place


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Which strings of `length` bytes of each text occur again, in any text; `copies` counts each text."""
    text = np.frombuffer(b"".join(own + b"\xff" for own in texts), np.uint8)
    sizes = np.array([len(own) + 1 for own in texts])
    left = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text))
    order = suffix_array(text, length)
    order = order[left[order] >= length]
    # neighbours whose common prefix reaches the length
    sums = prefix_sums(text)
    hashes = run_hashes(sums, order, order + length)
    same = hashes[1:] == hashes[:-1]
    repeated = np.repeat(copies > 1, sizes)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    ends = np.cumsum(sizes)
    return [repeated[end - size : end - length] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values, from running minima within blocks of that width."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


class Stretches(NamedTuple):
    """Runs of window starts with one anchor: the anchor, a hash of all text they span, first and last start.

    `places` holds the anchor of every place where one stands.
    """

    anchors: np.ndarray
    names: np.ndarray
    first: np.ndarray
    last: np.ndarray
    places: np.ndarray


def stretches(block: Block, length: int) -> Stretches:
    """Cut the windows of a block into stretches.

    The anchor of a window is the smallest hash of its substrings of ANCHOR bytes, so equal windows
    have equal anchors wherever they occur.
    """
    count = np.maximum(np.diff(block.offsets) - length + 1, 0)
    if not count.sum():
        empty = np.zeros(0, np.int64)
        return Stretches(empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty.astype(np.uint64))
    sums = prefix_sums(block.data)
    place = np.arange(len(block.data) - ANCHOR + 1)
    hashes = run_hashes(sums, place, place + ANCHOR)
    width = length - ANCHOR + 1
    least = sliding_minimum(hashes, width)
    document = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count) + block.offsets[:-1][document]
    anchors = least[start]
    fresh = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])])
    first, last = start[fresh], start[np.r_[fresh[1:], len(start)] - 1]
    # a place is an anchor if the largest anchor among the windows around it is its own hash
    around = np.full(len(hashes) + width - 1, np.iinfo(np.uint64).max, np.uint64)
    around[start + width - 1] = ~anchors
    places = hashes[~sliding_minimum(around, width) == hashes]
    return Stretches(anchors[fresh], run_hashes(sums, first, last + length), first, last, places)


def ask_stretches(blocks: Iterator[Block], length: int) -> Asked:
    """How often each anchor and each stretch occurs in a chunk."""
    parts = [side for block in blocks for part in [stretches(block, length)] for side in (part.names, part.places)]
    hashes, counts = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
    return hashes, np.minimum(counts, CROWD + 1).astype(np.int32)


def occurrences(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each request: 2 if the hash occurs more than once at all, plus 4 if more than CROWD times, plus 1 if no earlier chunk has it."""
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    total = np.bincount(place, numbers)
    answer = (np.where(total > 1, 2, 0) + np.where(total > CROWD, 4, 0)).astype(np.int32)[place]
    answer[first] += 1
    return answer


def spread(starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """All numbers of the runs that begin at `starts` and are `widths` long, end to end."""
    return np.repeat(starts - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())


def windows_of(block: Block, part: Stretches, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window in the chosen stretches."""
    starts = spread(part.first[chosen], part.last[chosen] - part.first[chosen] + 1)
    return starts, run_hashes(prefix_sums(block.data), starts, starts + length)


def repeated_hashes(table: pa.Table) -> pa.Table:
    """For each chunk those of its window hashes that occur more than once in all."""
    own = [unpacked(row, np.uint64) for row in table["names"].to_pylist()]
    _, place = np.unique(np.concatenate(own), return_inverse=True)
    again = np.bincount(place, table["copies"].combine_chunks().flatten().to_numpy())[place] > 1
    cuts = np.cumsum([len(row) for row in own])[:-1]
    return pa.table({"chunk": table["chunk"], "names": pa.array([b""] * len(own), pa.binary()),
                     "sizes": pa.array([[]] * len(own), pa.list_(pa.int32())), "flags": pa.array([b""] * len(own), pa.binary()),
                     "windows": pa.array([packed(row[hit]) for row, hit in zip(own, np.split(again, cuts), strict=True)], pa.binary())})


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Returns one row per input row: `id_column`, n_bytes, n_removed, n_spans (separate removed runs),
    kept_text (binary, the remaining bytes). Matches stay within documents and may overlap; all
    strings are judged on the input texts, so both sides of a repeat go. NULL, empty and shorter
    texts lose nothing; other columns are not read; rows without an id are left out,
    and rows that repeat an id are documents of their own.

    Windows of a text are cut into stretches by an anchor that equal windows share. Stretches whose
    anchor occurs only once are out at once. Of the others every different one travels once to the
    shard of its anchor, where a suffix array finds which of its windows occur again; copies of a
    stretch only count. A frequent passage would bring its surroundings in all documents to one
    shard; the windows around it are spread by their own hashes instead.
    """
    count = documents.count()
    shards = max(1, count // CHUNK)
    chunks = chunked(documents, CHUNK, id_column, text_column)
    seen = answers(chunks, shards, lambda blocks: ask_stretches(blocks, length), occurrences)

    def send(blocks: Iterator[Block], seen: np.ndarray) -> pa.Table:
        parts = [(block, stretches(block, length)) for block in blocks]
        asked = np.unique(np.concatenate([side for _, part in parts for side in part[:2]]))
        known: set[int] = set()
        crowded = [np.zeros(0, np.uint64)]
        rows: dict[int, tuple[list[int], list[int], list[bytes]]] = {}
        for block, part in parts:
            data = block.data.tobytes()
            often = seen[np.searchsorted(asked, part.anchors)]
            crowded.append(windows_of(block, part, np.flatnonzero(often >= 4), length)[1])
            again = np.flatnonzero((often >= 2) & (often < 4))
            codes = seen[np.searchsorted(asked, part.names[again])]
            targets = part.anchors[again] % np.uint64(4 * shards)
            for name, code, target, first, last in zip(part.names[again].tolist(), codes.tolist(), targets.tolist(),
                                                       part.first[again].tolist(), part.last[again].tolist(), strict=True):
                if name not in known:
                    known.add(name)
                    names, copies, texts = rows.setdefault(target, ([], [], []))
                    names.append(name)
                    copies.append(2 if code >= 2 else 1)
                    texts.append(data[first : last + length] if code % 2 else b"")
        # windows go to targets below zero
        windows, counts = np.unique(np.concatenate(crowded), return_counts=True)
        targets = (windows % np.uint64(4 * shards)).astype(np.int64)
        order = np.argsort(targets, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(targets[order])) + 1) if len(order) else []:
            rows[-1 - int(targets[own[0]])] = (windows[own], np.minimum(counts[own], 2), [])
        return pa.table({"target": pa.array(rows, pa.int64()),
                         "names": pa.array([packed(np.array(row[0], np.uint64)) for row in rows.values()], pa.binary()),
                         "copies": pa.array([row[1] for row in rows.values()], pa.list_(pa.int32())),
                         "texts": pa.array([row[2] for row in rows.values()], pa.list_(pa.binary()))})

    def sort(table: pa.Table) -> pa.Table:
        if table["target"][0].as_py() < 0:
            return repeated_hashes(table)
        names = [unpacked(row, np.uint64).tolist() for row in table["names"].to_pylist()]
        held: dict[int, tuple[bytes, int]] = {}
        for own, copies, texts in zip(names, table["copies"].to_pylist(), table["texts"].to_pylist(), strict=True):
            held |= {name: (text, many) for name, many, text in zip(own, copies, texts, strict=True) if text}
        found = repeated_windows([text for text, _ in held.values()], np.array([many for _, many in held.values()]), length)
        flags = dict(zip(held, found, strict=True))
        return pa.table({"chunk": table["chunk"], "names": table["names"],
                         "sizes": pa.array([[len(flags[name]) for name in own] for own in names], pa.list_(pa.int32())),
                         "flags": pa.array([np.packbits(np.concatenate([flags[name] for name in own])).tobytes() for own in names],
                                           pa.binary()),
                         "windows": pa.array([b""] * len(names), pa.binary())})

    def remove(texts: pa.Table, replies: pa.Table) -> pa.Table:
        names = np.concatenate([unpacked(row, np.uint64) for row in replies["names"].to_pylist()] or [np.zeros(0, np.uint64)])
        sizes = [np.array(row, np.int64) for row in replies["sizes"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(row, np.uint8), count=own.sum()) for row, own in
                 zip(replies["flags"].to_pylist(), sizes, strict=True)]
        sizes, flags = np.concatenate(sizes or [np.zeros(0, np.int64)]), np.concatenate(flags or [np.zeros(0, np.uint8)])
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(names)
        names, starts = names[order], starts[order]
        crowded = np.sort(np.concatenate([unpacked(row, np.uint64) for row in replies["windows"].to_pylist()] or [names[:0]]))
        rows = []
        for block in chunk_blocks(texts):
            part = stretches(block, length)
            at = np.minimum(np.searchsorted(names, part.names), max(0, len(names) - 1))
            hit = np.flatnonzero(names[at] == part.names) if len(names) else at[:0]
            widths = part.last[hit] - part.first[hit] + 1
            windows = spread(part.first[hit], widths)[flags[spread(starts[at[hit]], widths)] > 0]
            if len(crowded):
                others, hashes = windows_of(block, part, np.setdiff1d(np.arange(len(part.names)), hit), length)
                same = crowded[np.minimum(np.searchsorted(crowded, hashes), len(crowded) - 1)] == hashes
                windows = np.r_[windows, others[same]]
            change = np.zeros(len(block.data) + 1, np.int32)
            change[windows] += 1
            change[windows + length] -= 1
            removed = np.cumsum(change)[:-1] > 0
            begins = removed & ~np.r_[False, removed[:-1]]
            edge = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[edge] = removed[edge]
            lost, spans = (np.diff(np.r_[0, np.cumsum(side)][block.offsets]) for side in (removed, begins))
            edges = np.r_[0, np.cumsum(~removed)][block.offsets].tolist()
            kept = block.data[~removed].tobytes()
            rows.append(pa.table({"id": block.ids, "n_bytes": np.diff(block.offsets), "n_removed": lost, "n_spans": spans,
                                  "kept_text": pa.array([kept[a:b] for a, b in zip(edges, edges[1:], strict=False)], pa.binary())}))
        return pa.concat_tables(rows)

    def send_chunk(blocks: Iterator[Block], seen: np.ndarray) -> pa.Table:
        blocks = list(blocks)
        table = send(iter(blocks), seen)
        return table.append_column("chunk", pa.array(np.full(len(table), int(blocks[0].ids[0]) // CHUNK), pa.int64()))

    sent = with_answers(chunks, seen, send_chunk, "target long, names binary, copies array<int>, texts array<binary>, chunk long")
    found = sent.groupBy("target").applyInArrow(sort, "chunk long, names binary, sizes array<int>, flags binary, windows binary")
    return (chunks.groupBy("chunk").cogroup(found.groupBy("chunk"))
            .applyInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
            .withColumnRenamed("id", id_column))
