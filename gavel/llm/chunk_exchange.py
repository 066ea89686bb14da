"""Ask the whole corpus about the hashes that occur in each chunk of documents.

Documents are grouped into chunks of neighbouring ids. Each chunk sends its sorted distinct hashes,
cut by value into shards; a shard sees every chunk that has a hash and sends back one number for
each, in the order asked. A chunk can derive its own hashes again from its texts, so answers carry
no keys and no text leaves its chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text_blocks import Block, text_blocks

REQUEST = "chunk long, shard int, hashes binary, numbers binary"
REPLY = "chunk long, shard int, numbers binary"

# hashes and numbers of one chunk, sorted by hash
Asked = tuple[np.ndarray, np.ndarray]
# from all hashes of a shard, their numbers and where each chunk's begin, in order of chunks, to the answers
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def packed(values: np.ndarray) -> bytes:
    """Bytes of an array by significance; the upper ones of sorted or small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def chunk_blocks(table: pa.Table) -> Iterator[Block]:
    """The documents of one chunk in order of their ids."""
    return text_blocks(table.select(["id", "text"]).sort_by("id").to_batches())


def _cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's hashes begin in a sorted array, and its end."""
    edges = np.array([(number << 64) // shards for number in range(1, shards)], np.uint64)
    return np.r_[0, np.searchsorted(hashes, edges), len(hashes)]


def requests(asked: Asked, chunk: int, shards: int) -> pa.Table:
    """One row per shard that the chunk has hashes for."""
    hashes, numbers = asked
    cuts = _cuts(hashes, shards)
    wanted = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "chunk": pa.array(np.full(len(wanted), chunk), pa.int64()), "shard": pa.array(wanted, pa.int32()),
        "hashes": pa.array([packed(hashes[cuts[s] : cuts[s + 1]]) for s in wanted], pa.binary()),
        "numbers": pa.array([packed(numbers[cuts[s] : cuts[s + 1]]) for s in wanted], pa.binary())})


def answer_shard(table: pa.Table, answer: Answer) -> pa.Table:
    """Answer all requests to one shard."""
    table = table.sort_by("chunk")
    hashes = [unpacked(row, np.uint64) for row in table["hashes"].to_pylist()]
    numbers = np.concatenate([unpacked(row, np.int32) for row in table["numbers"].to_pylist()])
    replies = np.split(answer(np.concatenate(hashes), numbers), np.cumsum([len(own) for own in hashes])[:-1])
    return table.select(["chunk", "shard"]).append_column(
        "numbers", pa.array([packed(reply) for reply in replies], pa.binary()))


def chunked(documents: DataFrame, chunk_size: int, id_column: str, text_column: str) -> DataFrame:
    """id, text and chunk of every document that has an id; `chunk_size` neighbouring ids make a chunk."""
    return documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.floor(F.col(id_column) / chunk_size).alias("chunk"))


def answers(chunks: DataFrame, shards: int, ask: Callable[[Iterator[Block]], Asked], answer: Answer) -> DataFrame:
    """What the shards reply to each chunk.

    `ask` gives a chunk's sorted distinct hashes with a number each, `answer` a number for every
    request of a shard.
    """

    def asking(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return requests(ask(chunk_blocks(table)), key[0].as_py(), shards)

    return (chunks.groupBy("chunk").applyInArrow(asking, REQUEST)
            .groupBy("shard").applyInArrow(lambda table: answer_shard(table, answer), REPLY))


def with_answers(chunks: DataFrame, replies: DataFrame, use: Callable[[Iterator[Block], np.ndarray], pa.Table],
                 schema: str, kind: type = np.int32) -> DataFrame:
    """Go through every chunk again with the answers to its hashes, in the order asked.

    `kind` is the type of the numbers that the shards answered with.
    """

    def using(texts: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("shard")["numbers"].to_pylist()
        return use(chunk_blocks(texts), np.concatenate([unpacked(row, kind) for row in replies] or [np.zeros(0, kind)]))

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(using, schema)
