"""Near-duplicate documents by Order MinHash sketches and banded alignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.chunk_exchange import Asked, answers, with_answers
from gavel.llm.components import connected_components
from gavel.llm.storage import stored
from gavel.llm.text_blocks import Block, mix, prefix_sums, run_hashes, text_blocks, words

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
CHUNK = 2048
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def occurrence_labelled(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first, second, ... occurrence of a value within its group."""
    keys = mix(hashes ^ mix(group.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    place = np.arange(len(keys))
    fresh = np.r_[True, ranked[1:] != ranked[:-1]] if len(keys) else np.zeros(0, bool)
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(labelled: np.ndarray, starts: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """Order MinHash of each document: per sketch the two smallest shingles, in text order.

    `starts` is where each document's shingles begin; every document has at least one. Two documents
    agree in a sketch if the same two shingles are smallest in both and stand in the same order.
    """
    sizes = np.diff(np.r_[starts, len(labelled)])
    result = np.empty((len(starts), sketches), np.uint64)

    def smallest(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.minimum.reduceat(values, starts)
        hits = np.flatnonzero(values == np.repeat(least, sizes))
        return least, hits[np.searchsorted(hits, starts)]

    for sketch in range(sketches):
        values = mix(labelled ^ mix(np.array([sketch + 1], np.uint64)))
        first, first_at = smallest(values)
        values[first_at] = LAST
        second, second_at = smallest(values)
        ordered = first_at < second_at
        left, right = np.where(ordered, first, second), np.where(ordered, second, first)
        result[:, sketch] = mix(left ^ mix(right + np.uint64(sketch + 1)))
    return result


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a hash of its words, its order sketches, and 16 bits of every word."""
    for block in text_blocks(batches):
        found = words(block)
        count = np.diff(found.offsets)
        sums = prefix_sums(found.hashes)
        document = np.repeat(np.arange(len(count)), np.maximum(count - SHINGLE + 1, np.minimum(count, 1)))
        starts = np.searchsorted(document, np.arange(len(count)))
        begin = found.offsets[:-1][document] + np.arange(len(document)) - starts[document]
        shingles = run_hashes(sums, begin, np.minimum(begin + SHINGLE, found.offsets[1:][document]))
        sketches = np.zeros((len(count), SKETCHES), np.uint64)
        if len(document):
            sketches[count > 0] = order_sketches(occurrence_labelled(shingles, document), starts[count > 0])
        short = found.hashes.astype("<u2").tobytes()
        edges = (found.offsets * 2).tolist()
        whole = run_hashes(sums, found.offsets[:-1], found.offsets[1:])
        yield pa.record_batch({
            "id": pa.array(block.ids), "n_words": pa.array(count, pa.int64()), "words_hash": pa.array(whole.view(np.int64)),
            "sketches": pa.FixedSizeListArray.from_arrays(pa.array(sketches.view(np.int64).ravel()), SKETCHES).cast(pa.list_(pa.int64())),
            "short": pa.array([short[a:b] for a, b in zip(edges, edges[1:], strict=False)], pa.binary())})


def shingles_of(short: bytes) -> np.ndarray:
    """Word shingles of one document from the 16 bits kept of each word."""
    values = np.frombuffer(short, "<u2").astype(np.uint64)
    size = min(SHINGLE, len(values))
    if not size:
        return values
    total = np.zeros(len(values) - size + 1, np.uint64)
    for offset in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[offset : len(total) + offset] + np.uint64(1)
    return total


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the best alignment of equal elements at most `band` places apart.

    One row of the alignment table is one integer with a bit per element of `a`.
    """
    size = len(a)
    where: dict[int, int] = {}
    for place, value in enumerate(a):
        where[value] = where.get(value, 0) | 1 << place
    full = row = (1 << size) - 1
    window = (1 << 2 * band + 1) - 1
    for place, value in enumerate(b):
        match = where.get(value)
        if match:
            shift = place - band
            match &= window << shift if shift >= 0 else window >> -shift
            step = row & match
            row = (row + step | row - step) & full
    return size - row.bit_count()


def similarity(a: list[int], b: list[int], least: float = SIMILARITY) -> float:
    """Shingles aligned in order, as a share of all shingles of both; 0 if surely under `least`."""
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed or (Counter(a) & Counter(b)).total() < needed:
        return 0.0
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    band = int(total - 2 * needed) + 1
    common = head + tail + aligned(a[head : len(a) - tail], b[head : len(b) - tail], band)
    return common / (total - common)


def verified(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of ids whose texts are at least `least` similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["short_a"].to_pylist(), batch["short_b"].to_pylist(), strict=True)
            close = pa.array([similarity(shingles_of(a).tolist(), shingles_of(b).tolist(), least) >= least for a, b in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(close)

    def short(name: str) -> DataFrame:
        return sketched.select(F.col("id").alias(name), F.col("short").alias(f"short_{name}"))

    return pairs.join(short("a"), "a").join(short("b"), "b").mapInArrow(verify, "a long, b long")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of different ids x and y once, as a < b."""
    return pairs.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def end_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the smallest and the largest id of every sketch that it shares."""
    ends = shared.groupBy("number", "sketch").agg(F.array(F.min("id"), F.max("id")).alias("ends"))
    return ordered_pairs(shared.join(ends, ["number", "sketch"]).select(F.col("id").alias("x"), F.explode("ends").alias("y")))


def centre_pairs(shared: DataFrame, rare: DataFrame) -> DataFrame:
    """Each document with the centre of every sketch, whose shingles the most documents have.

    Copies that were each changed in another place are only similar to the text they stem from or
    to those copies that changed least.
    """
    known = shared.join(rare.select("id", "common").distinct(), "id")
    centres = known.groupBy("number", "sketch").agg(F.max_by("id", F.struct("common", "id")).alias("centre"))
    return ordered_pairs(known.join(centres, ["number", "sketch"]).select(F.col("id").alias("x"), F.col("centre").alias("y")))


def crowded(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents of sketches that several classes share: id, component."""
    placed = (shared.join(classes.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "number", "sketch", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("number", "sketch").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("number", "sketch"))
    return placed.join(mixed, ["number", "sketch"]).select("id", "component").distinct()


def rare_shingles(documents: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each document: id, size (all its shingles), common, shingle, place (0 is the rarest).

    `documents` has id and text, 16 bits of every word. There are so many of each document that two
    documents which are at least `least` similar have one in common. Those that no other document
    has are left out. `common` tells how widespread all shingles of the document are: the mean
    logarithm of the number of documents that have each.
    """
    shards = max(1, documents.count() // CHUNK)
    chunks = documents.select("id", "text", F.floor(F.col("id") / CHUNK).alias("chunk"))

    def labelled(blocks: Iterator[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sizes, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for block in blocks:
            data, edges = block.data.tobytes(), block.offsets.tolist()
            own = [shingles_of(data[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            ids.append(block.ids)
            sizes.append(np.array([len(part) for part in own]))
            shingles.append(occurrence_labelled(np.concatenate(own), np.repeat(np.arange(len(own)), sizes[-1])))
        return np.concatenate(ids), np.concatenate(sizes), np.concatenate(shingles)

    def ask(blocks: Iterator[Block]) -> Asked:
        hashes, counts = np.unique(labelled(blocks)[2], return_counts=True)
        return hashes, counts.astype(np.int32)

    def total(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        _, place = np.unique(hashes, return_inverse=True)
        return np.bincount(place, numbers).astype(np.int32)[place]

    def choose(blocks: Iterator[Block], seen: np.ndarray) -> pa.Table:
        ids, sizes, shingles = labelled(blocks)
        holders = seen[np.unique(shingles, return_inverse=True)[1]]
        document = np.repeat(np.arange(len(sizes)), sizes)
        common = np.bincount(document, np.log(holders), len(sizes)) / sizes
        order = np.lexsort((shingles, holders, document))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        taken = np.flatnonzero((sizes[document] - place >= least * sizes[document] - 1e-6) & (holders[order] > 1))
        return pa.table({"id": ids[document[taken]], "size": sizes[document[taken]], "common": common[document[taken]],
                         "shingle": shingles[order[taken]].view(np.int64), "place": place[taken]})

    return with_answers(chunks, answers(chunks, shards, ask, total), choose, "id long, size long, common double, shingle long, place long")


def rare_pairs(rare: DataFrame, least: float) -> DataFrame:
    """All pairs of documents of different classes that can be at least `least` similar.

    Similar documents share one of their rarest shingles, and in the shorter document it is among
    even fewer. What a crowd has in common is not rare, so its documents only meet over the rest.
    Classes meet first, by the sizes and places in them, and then their members, so that a large class is
    never paired with itself.
    """
    share = least / (1 + least)
    short = rare.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6).select(
        "shingle", F.col("component").alias("low"), F.col("id").alias("x"), F.col("size").alias("size_x"), F.col("place").alias("place_x"))
    long = rare.select(
        "shingle", F.col("component").alias("high"), F.col("id").alias("y"), F.col("size").alias("size_y"), F.col("place").alias("place_y"))
    # shingles from the shared one on must suffice for the similarity
    left = F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    meetings = short.drop("x").distinct().join(long.drop("y").distinct(), "shingle").where(
        (F.col("low") != F.col("high")) & (F.col("size_x") <= F.col("size_y")) & (F.col("size_x") >= least * F.col("size_y") - 1e-6)
        & (left >= share * (F.col("size_x") + F.col("size_y")) - 1e-6))
    return ordered_pairs(meetings.join(short, ["shingle", "low", "size_x", "place_x"])
                         .join(long, ["shingle", "high", "size_y", "place_y"]).select("x", "y"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least: float = SIMILARITY) -> DataFrame:
    """The class of near copies of every document: `id_column`, class_id, class_size.

    Two documents are linked when at least `least` of their five-word shingles align in order; a
    class is everything connected by links and is named by its smallest id. Documents with the same
    words are always one class, so empty and NULL texts are too. Shorter texts than five words only
    match equal ones. Rows without an id are left out. An empty table gives no rows; other columns
    are not read.

    Equal texts collapse to one representative before anything is compared. Representatives that
    share one of twelve sketches are candidates, which two documents at similarity 0.8 do except
    once in 100,000 pairs. Each is first aligned with the two ends of the sketch. Where several
    classes share a sketch, each is also aligned with the document whose shingles are the most
    common ones, which joins large classes at a few alignments per member. Then all pairs across
    the remaining classes that share enough rare shingles are aligned.
    """
    texts = (documents.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    sketched = stored(texts.mapInArrow(
        sketch_texts, "id long, n_words long, words_hash long, sketches array<long>, short binary"), "sketches")
    same = ["words_hash", "n_words"]
    first = sketched.groupBy(*same).agg(F.min("id").alias("first"))
    kept = stored(sketched.where("n_words > 0").groupBy(*same).agg(F.min(F.struct("id", "sketches")).alias("kept"))
                  .select("kept.*"), "representatives")
    each = kept.select("id", F.posexplode("sketches").alias("number", "sketch"))
    holders = each.groupBy("number", "sketch").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = stored(each.join(holders, ["number", "sketch"]), "shared-sketches")

    ends = stored(end_pairs(shared), "candidates")
    links = stored(verified(ends, sketched, least), "links")
    large = shared.where("holders > 3")  # the ends of smaller ones are all their pairs
    crowd = stored(crowded(large, connected_components(links)), "crowds")
    crowd_texts = sketched.join(crowd, "id").select("id", F.col("short").alias("text"))
    rare = stored(rare_shingles(crowd_texts, least), "rare-shingles")
    centred = stored(centre_pairs(large, rare).join(ends, ["a", "b"], "left_anti"), "candidates")
    classes = connected_components(links.union(verified(centred, sketched, least)))
    placed = stored(rare.join(classes.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "rare-shingles")
    links = verified(stored(rare_pairs(placed, least), "candidates"), sketched, least)
    known = named_by(first.select(*same, F.col("first").alias("class_id")), classes)
    for side in ("a", "b"):  # from here on, links between classes
        links = named_by(links.withColumnRenamed(side, "class_id"), classes).withColumnRenamed("class_id", side)
    named = named_by(known, connected_components(links))
    members = stored(sketched.select("id", *same).join(named, same).select("id", "class_id"), "classes")
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return members.join(sizes, "class_id").select(F.col("id").alias(id_column), "class_id", "class_size")


def named_by(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Replace class_id by the component it belongs to, if any."""
    return (rows.join(classes.withColumnRenamed("node", "class_id"), "class_id", "left")
            .withColumn("class_id", F.coalesce("component", "class_id")).drop("component"))
