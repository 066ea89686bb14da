"""Mix sources to target weights by budgeting down a domain-language-source tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import stored

WORD = "[^\\x20\\x09-\\x0D]+"
LEAVES = 100_000
BUCKET_BITS = 16

Path = tuple[str, ...]


def shared_out(budget: float, wants: Mapping[Path, float], supply: Mapping[Path, float]) -> dict[Path, float]:
    """Divide a budget by weight; what one sibling cannot fill goes to the others by their weights."""
    given: dict[Path, float] = {}
    open_nodes = {node for node in wants if wants[node] > 0}
    while open_nodes:
        total = sum(wants[node] for node in open_nodes)
        short = {node for node in open_nodes if budget * wants[node] / total >= supply[node]}
        if not short:
            return given | {node: budget * wants[node] / total for node in open_nodes}
        given |= {node: supply[node] for node in short}
        budget = max(0.0, budget - sum(supply[node] for node in short))
        open_nodes -= short
    return given


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict[Path, float]:
    """Tokens to take from each leaf of the tree.

    `weights` holds relative weights among siblings by path, 1 where none is given. A node can give
    at most `epochs` times the tokens below it, so a shortage stays among siblings as long as they
    can fill it and only the rest goes to the siblings of the ancestors.
    """
    supply: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, count in tokens.items():
        for depth in range(len(leaf) + 1):
            supply[leaf[:depth]] += count * epochs
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    level = {(): min(budget, supply[()])}
    while any(node in children for node in level):
        level = {child: share for node, own in level.items()
                 for child, share in shared_out(own, {c: weights.get(c, 1.0) for c in sorted(children[node])}, supply).items()}
    return level


def mix_sources(documents: DataFrame, path: Sequence[str], weights: Mapping[Path, float], budget: float | None = None,
                epochs: int = 4, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How often each document enters a mixture that follows target weights.

    `path` names the columns from the root of the tree to its leaves, such as domain, language and
    source; NULLs in them form a node named "". `budget` is in words, by default as many as the
    documents have. Returns one row per input row: `id_column`, the path columns, n_tokens, and
    copies (0 to `epochs`; 0 for documents left out and for texts without words).

    A leaf's budget is filled with whole epochs, then with the longest prefix of one more epoch that
    fits. The order of an epoch is a hash of seed, epoch and id. Prefixes are cut by a histogram of
    that hash, so only the documents of one narrow bucket per leaf are ever sorted; a leaf with any
    share of the rows is spread over all tasks. Node totals alone reach the driver, at most
    100,000 leaves.
    """
    path = list(path)
    text = F.coalesce(F.col(text_column), F.lit(""))
    sizes = stored(documents.select(F.col(id_column).alias("id"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in path],
                                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens")), "mixing")
    leaves = sizes.groupBy(*path).agg(F.sum("n_tokens").alias("n")).limit(LEAVES + 1).collect()
    if len(leaves) > LEAVES:
        raise ValueError(f"more than {LEAVES} leaves; choose coarser path columns")
    tokens = {tuple(row[c] for c in path): row["n"] for row in leaves if row["n"]}
    wanted = leaf_budgets(tokens, weights, sum(tokens.values()) if budget is None else budget, epochs)
    plan = [(*leaf, int(wanted.get(leaf, 0) // count), int(wanted.get(leaf, 0) % count)) for leaf, count in tokens.items()]
    schema = ", ".join(f"`{c}` string" for c in path) + ", full int, rest long"
    planned = (sizes.where("n_tokens > 0").join(documents.sparkSession.createDataFrame(plan, schema), path)
               .withColumn("place", F.xxhash64(F.lit(seed), "full", "id"))
               .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS)))
    before = Window.partitionBy(*path).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (planned.groupBy(*path, "bucket").agg(F.sum("n_tokens").alias("inside"), F.max("rest").alias("rest"))
               .withColumn("before", F.coalesce(F.sum("inside").over(before), F.lit(0))))
    cut = (buckets.where("before <= rest AND before + inside > rest")
           .select(*path, F.col("bucket").alias("cut_bucket"), "before"))
    placed = planned.join(F.broadcast(cut), path, "left")  # a row per leaf at most
    running = Window.partitionBy(*path).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = (placed.where("bucket = cut_bucket")
              .withColumn("taken", (F.col("before") + F.sum("n_tokens").over(running) <= F.col("rest")).cast("int")))
    elsewhere = placed.where("cut_bucket IS NULL OR bucket <> cut_bucket").withColumn(
        "taken", F.coalesce(F.col("bucket") < F.col("cut_bucket"), F.lit(False)).cast("int"))
    columns = [F.col("id").alias(id_column), *path, "n_tokens"]
    chosen = at_cut.unionByName(elsewhere).select(*columns, (F.col("full") + F.col("taken")).alias("copies"))
    return chosen.unionByName(sizes.where("n_tokens = 0").select(*columns, F.lit(0).alias("copies")))
