"""Remove passages that an earlier document already has, located by Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.chunk_exchange import answers, chunked, with_answers
from gavel.llm.text_blocks import Block, Words, prefix_sums, run_hashes, words

WINDOW = 13
CHUNK = 2048
# Words become characters from here on, so that an automaton over text runs over words.
FIRST_CHARACTER = 0xE000
# Most words in the phrases of one automaton; there are characters for a million different ones.
SHARD_WORDS = 500_000


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document and hash of every window of `size` words within one document."""
    count = np.maximum(np.diff(found.offsets) - size + 1, 0)
    document = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count) + found.offsets[:-1][document]
    return first, document, run_hashes(prefix_sums(found.hashes), first, first + size)


def ask_windows(blocks: Iterator[Block], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of a chunk."""
    hashes = [np.unique(windows(words(block), size)[2]) for block in blocks]
    hashes = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]))
    return hashes, np.zeros(len(hashes), np.int32)


def in_earlier_chunk(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
    """1 for each request whose window an earlier chunk has asked for too."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    repeated = np.zeros(len(hashes), np.int32)
    repeated[order[1:]] = ranked[1:] == ranked[:-1]
    return repeated


def passages(first: np.ndarray, repeated: np.ndarray, size: int) -> np.ndarray:
    """Windows that together cover each run of repeated windows: every `size`-th one and the last."""
    chosen = first[repeated]
    if not len(chosen):
        return chosen
    starts = np.r_[True, np.diff(chosen) != 1]
    place = np.arange(len(chosen))
    place = place - np.maximum.accumulate(np.where(starts, place, 0))
    return chosen[(place % size == 0) | np.r_[starts[1:], True]]


def locate(found: Words, phrases: np.ndarray, owners: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Which words of a block lie in an occurrence of a phrase that an earlier document owns.

    `phrases` are first words of phrases in this block and `owners` the smallest ids that have them.
    """
    count = np.diff(found.offsets)
    document = np.repeat(np.arange(len(count)), count)
    # one separator after each document keeps phrases from matching across documents
    symbols = np.zeros(len(found.hashes) + len(count), "<u4")
    place = np.arange(len(found.hashes)) + document
    removed = np.zeros(len(found.hashes) + 1, np.int64)
    shard = max(1, SHARD_WORDS // size)
    for begin in range(0, len(phrases), shard):
        own = phrases[begin : begin + shard]
        # words of no phrase in the shard share one character
        known = np.unique(found.hashes[np.unique(own[:, None] + np.arange(size))])
        number = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
        symbols[place] = np.where(known[number] == found.hashes, number + 1, 0) + FIRST_CHARACTER
        text = symbols.tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton()
        for start, owner in zip(place[own].tolist(), owners[begin : begin + shard].tolist(), strict=True):
            automaton.add_word(text[start : start + size], owner)
        automaton.make_automaton()
        hits = np.fromiter((value for hit in automaton.iter(text) for value in hit), np.int64).reshape(-1, 2)
        holder = np.searchsorted(found.offsets + np.arange(len(found.offsets)), hits[:, 0], side="right") - 1
        start = hits[:, 0] - holder - size + 1
        start = start[ids[holder] > hits[:, 1]]
        np.add.at(removed, start, 1)
        np.add.at(removed, start + size, -1)
    return np.cumsum(removed[:-1]) > 0


def kept_texts(block: Block, found: Words, removed: np.ndarray) -> list[bytes]:
    """The words that stay of each document, joined by single spaces."""
    stay = np.flatnonzero(~removed)
    holder = np.searchsorted(found.offsets, stay, side="right") - 1
    followed = np.r_[holder[1:] == holder[:-1], False][: len(stay)]
    change = np.zeros(len(block.data) + 2, np.int8)
    change[found.starts[stay]] += 1
    np.subtract.at(change, found.ends[stay] + followed, 1)
    mask = np.cumsum(change[: len(block.data)], dtype=np.int8) > 0
    data = block.data.copy()
    spaces = found.ends[stay][followed]
    data[spaces] = 0x20
    edges = np.r_[0, np.cumsum(mask)][block.offsets].tolist()
    kept = data[mask].tobytes()
    return [kept[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def remove_repeated_phrases(documents: DataFrame, size: int = WINDOW, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of `size` words which a document with a smaller id has too.

    Returns one row per input row: `id_column`, n_words, n_removed, kept_text (binary UTF-8, the
    remaining words joined by single spaces). Words are runs without white space, compared as they
    are. Windows are judged on the input texts. NULL, empty and shorter texts lose nothing; other
    columns are not read; rows without an id are left out,
    and rows that repeat an id are documents of their own.

    Chunks of documents first find out which of their passages an earlier chunk has. The confirmed
    ones in a block of documents are compiled into automata of bounded size, and streaming the block through
    them locates every occurrence.
    """

    def use(blocks: Iterator[Block], earlier: np.ndarray) -> pa.Table:
        blocks = list(blocks)
        parts = [(block, found := words(block), windows(found, size)) for block in blocks]
        # documents come in order of ids, so the first place of a window is its smallest owner
        hashes, at = np.unique(np.concatenate([part[2] for *_, part in parts]), return_index=True)
        owner = np.concatenate([block.ids[part[1]] for block, _, part in parts])[at]
        owner = np.where(earlier > 0, np.iinfo(np.int64).min, owner)
        rows = []
        for block, found, (first, document, own) in parts:
            owners = owner[np.searchsorted(hashes, own)]
            repeated = owners < block.ids[document]
            phrases = passages(first, repeated, size)
            removed = locate(found, phrases, owners[np.searchsorted(first, phrases)], block.ids, size)
            lost = np.r_[0, np.cumsum(removed)][found.offsets]
            rows.append(pa.table({"id": block.ids, "n_words": np.diff(found.offsets), "n_removed": np.diff(lost),
                                  "kept_text": pa.array(kept_texts(block, found, removed), pa.binary())}))
        return pa.concat_tables(rows)

    chunks = chunked(documents, CHUNK, id_column, text_column)
    earlier = answers(chunks, max(1, documents.count() // CHUNK), lambda blocks: ask_windows(blocks, size), in_earlier_chunk)
    return (with_answers(chunks, earlier, use, "id long, n_words long, n_removed long, kept_text binary")
            .withColumnRenamed("id", id_column))
