"""Exact, gapless row numbers within groups, without funnelling a large group into one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a group to a single
task. When one group (one arrival day, one hearing date) holds a large share of the data, that
task becomes the bottleneck. Here the rows are instead range-partitioned on (group, order) -- the
sampling range partitioner splits a hot group across many tasks -- and each row takes its
position from ``monotonically_increasing_id`` (partition index, offset in partition). A small
table of per-(group, partition) counts then turns positions into numbers 1..n per group. The
count table has at most (#groups + #partitions) rows, so it is joined (and broadcast by the
planner only when its measured size is small).

Positions and counts must come from one and the same physical partitioning, so the sorted,
positioned rows are written once as a Parquet table under the shared storage root and both the
count table and the numbered rows read that table. (Reading the shuffle twice is not safe:
adaptive execution may coalesce the two reads differently.)

The order must be total (include a unique tiebreaker) for the numbers to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import fresh_folder

_PART_SHIFT = 33


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    name: str,
    start: int | Column = 0,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... within each group of ``group`` following ``order``.

    ``group`` may be empty for one global sequence (surrogate keys). NULL group values form
    their own group.
    """
    group = list(group)
    keys = [F.col(g) for g in group] + _sort_cols(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    located = ordered.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _PART_SHIFT).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _PART_SHIFT), _PART_SHIFT)).alias("_pos"),
    ).drop("_mid")
    path = fresh_folder(df.sparkSession, "numbering")
    located.write.parquet(path)
    located = df.sparkSession.read.parquet(path)
    counts = located.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not group:
        w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    # Stored, so that the planner knows how small the table is and need not shuffle the rows again.
    counted = fresh_folder(df.sparkSession, "numbering-counts")
    offsets.write.parquet(counted)
    offsets = df.sparkSession.read.schema(offsets.schema).parquet(counted)
    cond = [located["_part"] == offsets["_part"]] + [located[g].eqNullSafe(offsets[g]) for g in group]
    joined = located.join(offsets, on=cond, how="inner")
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = start_col + offsets["_before"] + (located["_pos"] - offsets["_first"]) + F.lit(1)
    return joined.select(located["*"], number.alias(name)).drop("_part", "_pos")
