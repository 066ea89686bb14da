"""Exact de-duplication by a tree of merges over sorted digest runs, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored

RUNS = 256
FAN_IN = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     largest: bool = True) -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Texts are equal when their normalised forms are. The document with the largest id stays, or
    with the smallest if `largest` is false. Returns one row per input row: `id_column`, keep_id,
    group_size, kept, digest (SHA-256 of the normalised text). NULL and empty texts form one group;
    an empty table gives no rows; columns besides the two are not read. If rows repeat an id, each
    of them is marked like the others with that id.

    Each scan partition holds one run of digests. In every round FAN_IN neighbouring runs exchange
    and merge, keeping per digest one identifier and a count, so a text copied into any number of
    rows travels as one row per run. A digest only matches one of the same text length.
    """
    text = normalised(F.col(text_column))
    digests = stored(
        documents.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         F.octet_length(text).alias("size"),
                         (F.spark_partition_id() % RUNS).alias("run"))
        .sortWithinPartitions("digest"), "digests")
    chosen = F.max("keep_id") if largest else F.min("keep_id")
    runs = digests.select("run", "digest", "size", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    width = 1
    while True:
        runs = (runs.groupBy((F.floor(F.col("run") / min(width, FAN_IN))).alias("run"), "digest", "size")
                .agg(chosen.alias("keep_id"), F.sum("copies").alias("copies"))
                .sortWithinPartitions("run", "digest"))
        if width >= RUNS:
            break
        width *= FAN_IN
    return (digests.join(runs.drop("run"), ["digest", "size"])
            .select(F.col("id").alias(id_column), "keep_id", F.col("copies").alias("group_size"),
                    (F.col("id") == F.col("keep_id")).alias("kept"), "digest"))
