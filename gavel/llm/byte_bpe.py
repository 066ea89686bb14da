"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
import ctypes
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import compress, islice
from threading import Lock, Timer

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where a long text may be cut: no piece holds white space after other characters.
CUT = regex.compile(r"(?<=\S)(?=\s)")
PART_CHARACTERS = 1 << 20

# Pieces over WINDOW bytes are encoded in windows that overlap by half.
WINDOW = 128
STEPS = 16
QUERY_BYTES = 100_000
# Pieces remembered between blocks, by a rough count of the memory they take.
KNOWN_BYTES = 40 << 20
ENTRY_BYTES = 180
# A process whose tasks have ended frees them after so many seconds, unless it gets another task before.
IDLE_SECONDS = 5
OUTPUT_BYTES = 4 << 20

# One row per token position: g (position in the batch), w (piece), tok. Each step contracts, in every
# piece that still has a mergeable pair, the leftmost pair of lowest rank.
CONTRACT_LEFTMOST = f"""
WITH RECURSIVE state(step, g, w, tok) AS (
  SELECT 0, g, w, tok FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT *, lead(g) OVER place AS next_g, lead(w) OVER place AS next_w, lead(tok) OVER place AS next_tok
     FROM state WHERE step < {STEPS} WINDOW place AS (ORDER BY g)),
   ranked AS MATERIALIZED (
     SELECT p.*, m.merged FROM pairs p
     LEFT JOIN merges m ON m.pair = (p.tok::BIGINT << 32 | p.next_tok) AND p.next_w = p.w),
   best AS (
     SELECT w, min(merged::BIGINT << 32 | g) AS pick, arg_min(next_g, merged::BIGINT << 32 | g) AS gone
     FROM ranked WHERE merged IS NOT NULL GROUP BY w)
   SELECT step + 1, g, r.w, CASE WHEN g = (pick & 4294967295) THEN merged ELSE tok END
   FROM ranked r JOIN best ON best.w = r.w WHERE g <> gone))
SELECT * FROM state
"""

# Bytes of each piece from its tokens, in order.
DECODE = """
SELECT p.w, unhex(string_agg(v.bytes, '' ORDER BY p.g)) AS bytes
FROM tokens p JOIN vocabulary v ON v.tok = p.tok GROUP BY p.w ORDER BY p.w
"""


class Rows:
    """Rows of numbers of any length, end to end in one array."""

    def __init__(self, kind: str):
        self.data, self.starts, self.sizes = np.empty(0, kind), np.empty(0, np.int64), np.empty(0, np.int32)

    def extend(self, rows: list[bytes]) -> None:
        sizes = np.array([len(row) for row in rows], np.int32) // self.data.itemsize
        self.starts = np.concatenate([self.starts, len(self.data) + np.cumsum(sizes, dtype=np.int64) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.data = np.concatenate([self.data, np.frombuffer(b"".join(rows), self.data.dtype)])

    def joined(self, places: np.ndarray) -> np.ndarray:
        """The rows at these places, one after the other."""
        sizes = self.sizes[places]
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        return self.data[np.repeat(self.starts[places] - before, sizes) + np.arange(sizes.sum())]

    def keep(self, kept: np.ndarray) -> None:
        """Drop all rows but these."""
        self.data = self.data[np.repeat(kept, self.sizes)]
        self.sizes = self.sizes[kept]
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can; other processes of the executor need it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes and decodes pieces with the merge table in an in-memory database of one task process."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        merges = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, merged = np.array(merges).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._load("merges", pair=left << 32 | right, merged=merged.astype(np.int32))
        self._load("vocabulary", tok=pa.array(ranks.values(), pa.int32()), bytes=pa.array([t.hex() for t in ranks]))
        self.busy = Lock()
        self.forget()
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def forget(self) -> None:
        """Free what has been learned, unless a task is using it."""
        if self.busy.acquire(blocking=False):
            self._number({})
            self.ids, self.decoded = Rows("<u4"), Rows("u1")
            self.busy.release()
            return_memory()

    def _number(self, pieces: Iterable[str]) -> None:
        """Number these pieces from 0; a piece that is looked up and has no number gets the next one."""
        self.numbers: defaultdict[str, int] = defaultdict(None, {piece: number for number, piece in enumerate(pieces)})
        self.numbers.default_factory = self.numbers.__len__
        self.met_again = np.zeros(len(self.numbers), bool)
        self.held = sum(ENTRY_BYTES + 6 * len(piece) for piece in self.numbers)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Hold what has been learned for a task, and for the next one if it starts soon."""
        with self.busy:
            return_memory()
            yield
        return_memory()
        timer = Timer(IDLE_SECONDS, self.forget)
        timer.daemon = True
        timer.start()

    def _load(self, name: str, **columns) -> None:
        self.db.register("loaded", pa.table(columns))
        self.db.sql(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before and keep their token ids and decoded bytes, in the order of their numbers."""
        texts = [piece.encode() for piece in pieces]
        whole = {text: self.ranks[text].to_bytes(4, "little") for text in texts if text in self.ranks}
        long = [text for text in texts if len(text) > WINDOW and text not in whole]
        windows = {text[start : start + WINDOW]: b"" for text in long for start in self._starts(text)}
        windows.update((text, b"") for text in texts if len(text) <= WINDOW and text not in whole)
        for group in _groups(windows):
            windows.update(zip(group, self._contract(group), strict=True))
        done = whole | windows | {text: self._stitch(text, windows) for text in long}
        for group in _groups(texts):
            ids = [done[text] for text in group]
            self.ids.extend(ids)
            self.decoded.extend(self._decode(ids))
        self.held += sum(ENTRY_BYTES + 6 * len(piece) for piece in pieces)

    @staticmethod
    def _starts(text: bytes) -> range:
        return range(0, max(len(text) - WINDOW // 2, 1), WINDOW // 2)

    def _stitch(self, text: bytes, windows: dict[bytes, bytes]) -> bytes:
        """Tokens of a piece from those of its windows.

        Whether two tokens can be neighbours depends on these two alone. So where two windows have one token
        in common, the first may go on as the second does. Windows without one are encoded together.
        """
        parts = []
        begin, ids = 0, np.frombuffer(windows[text[:WINDOW]], "<u4")
        for start in self._starts(text)[1:]:
            end = start + WINDOW
            after = np.frombuffer(windows[text[start:end]], "<u4")
            while True:
                own, other = (np.stack([first + np.cumsum(self.lengths[part]), part]) for first, part in ((begin, ids), (start, after)))
                shared = np.flatnonzero(np.isin(own[0] << 32 | own[1], other[0] << 32 | other[1]))
                if len(shared) or start == begin:
                    break
                start = begin
                after = np.frombuffer(self._contract([text[start:end]])[0], "<u4")
            if len(shared):
                parts.append(ids[: shared[0]])
                first = int(np.flatnonzero(other[0] == own[0][shared[0]])[0])
                begin, ids = int(other[0][first] - self.lengths[after[first]]), after[first:]
            else:
                begin, ids = start, after
        return np.concatenate([*parts, ids]).astype("<u4").tobytes()

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(piece) for piece in pieces])
        state = {"g": np.arange(sizes.sum(), dtype=np.int32),
                 "w": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
                 "tok": self.single[np.frombuffer(b"".join(pieces), np.uint8)]}
        ended = []
        while len(state["g"]):
            self._load("start", **state)
            rows = self.db.sql(CONTRACT_LEFTMOST).to_arrow_table()
            rows = {name: rows.column(name).to_numpy() for name in rows.column_names}
            step = rows.pop("step")
            last = np.zeros(len(pieces), np.int32)
            np.maximum.at(last, rows["w"], step)
            kept = step == last[rows["w"]]
            going = kept & (step == STEPS)
            ended.append({name: values[kept & ~going] for name, values in rows.items()})
            state = {name: values[going] for name, values in rows.items()}
        place, owner, tokens = (np.concatenate([part[name] for part in ended]) for name in ("g", "w", "tok"))
        ids = tokens[np.argsort(place)].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]

    def _decode(self, tokens: list[bytes]) -> list[bytes]:
        """The bytes that each row of token ids stands for."""
        ids = np.frombuffer(b"".join(tokens), "<u4")
        owner = np.repeat(np.arange(len(tokens)), [len(own) // 4 for own in tokens])
        self._load("tokens", g=np.arange(len(ids)), w=owner, tok=ids.astype(np.int32))
        return self.db.sql(DECODE).to_arrow_table().column("bytes").to_pylist()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Token ids (little-endian unsigned 32-bit) and decoded bytes of each text."""
        if self.held > KNOWN_BYTES:
            # Most pieces come once. Those that came again since the last time are likely to do so once more.
            self.ids.keep(self.met_again)
            self.decoded.keep(self.met_again)
            self._number(compress(self.numbers, self.met_again.tolist()))
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, self.split.findall(text)), np.int32) for text in texts]
        for row in found:
            self.met_again[row[row < known]] = True
        if len(self.numbers) > known:
            self.learn(list(islice(self.numbers, known, None)))
            self.met_again = np.concatenate([self.met_again, np.zeros(len(self.numbers) - known, bool)])
        return [(self.ids.joined(row).tobytes(), self.decoded.joined(row).tobytes()) for row in found]

    def encode_long(self, text: str) -> tuple[bytes, bytes]:
        """The same for one text of any length, part by part."""
        both, begin = [], 0
        while begin < len(text) or not both:
            cut = CUT.search(text, begin + PART_CHARACTERS)
            end = cut.start() if cut else len(text)
            both += self.encode([text[begin:end]])
            begin = end
        return b"".join([ids for ids, _ in both]), b"".join([part for _, part in both])


def _groups(pieces: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Pieces in groups of about QUERY_BYTES."""
    group, size = [], 0
    for piece in pieces:
        group.append(piece)
        size += len(piece)
        if size >= QUERY_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


@cache
def codec(rank_file: bytes, pattern: str) -> Codec:
    """One codec per process, so that its tables are set up once."""
    return Codec(rank_file, pattern)


def encode_texts(documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text with the merge ranks and decode the ids again.

    Returns one row per input row: `id_column`, n_tokens, token_ids (binary, little-endian unsigned
    32-bit integers), decoded (binary). Special tokens are ordinary text. NULL and empty texts give
    no tokens; other columns are not read.

    Texts are cut into pieces by `pattern`. Within each partition a recursive query joins the token
    positions of the new pieces to the merge table until no pair is left; pieces met again are
    looked up. A text is processed whole, however long.
    """

    def groups(lengths: list[int]) -> Iterator[tuple[int, int]]:
        """Neighbouring texts of about a megabyte together; a long text is alone."""
        first, size = 0, 0
        for place, length in enumerate(lengths):
            if place > first and size + length > OUTPUT_BYTES // 4:
                yield first, place
                first, size = place, 0
            size += length
        if lengths:
            yield first, len(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks, pattern)
        with own.in_use():
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1)
                for first, last in groups(pc.binary_length(texts).to_pylist()):
                    part = texts[first:last].to_pylist()
                    both = own.encode(part) if len(part) > 1 else [own.encode_long(part[0])]
                    yield pa.record_batch({
                        "id": ids[first:last], "n_tokens": pa.array([len(tokens) // 4 for tokens, _ in both], pa.int64()),
                        "token_ids": pa.array([tokens for tokens, _ in both], pa.binary()),
                        "decoded": pa.array([text for _, text in both], pa.binary())})
                    return_memory()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return (rows.mapInArrow(encode, "id long, n_tokens long, token_ids binary, decoded binary")
            .withColumnRenamed("id", id_column))
