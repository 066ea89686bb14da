"""Cases that belong to one dispute through their parent cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import fresh_folder


def _stored(rows: DataFrame) -> DataFrame:
    path = fresh_folder(rows.sparkSession, "families")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dispute_roots(cases: DataFrame) -> DataFrame:
    """case_id and root, an id that all cases connected through parents have in common.

    Every id has at most one parent, so following parents ends at an id without one or in a circle. Each round
    doubles the steps taken: `up` is the id reached, `low` the smallest id on the way there, and `root` the
    smallest on the way from there on. Once a round leaves every root as it is, the ways lie at the end or go
    round the whole circle. A chain of a million cases takes about twenty rounds.
    """
    named = cases.where("parent_case_id IS NOT NULL").select(F.col("parent_case_id").alias("node"), F.lit(None).cast("string").alias("parent"))
    nodes = (cases.select(F.col("case_id").alias("node"), F.col("parent_case_id").alias("parent")).unionByName(named)
             .groupBy("node").agg(F.max("parent").alias("parent")))
    ways = _stored(nodes.select("node", F.coalesce("parent", "node").alias("up"), F.col("node").alias("low"),
                                F.lit(None).cast("string").alias("root")))
    while True:
        onward = ways.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("low").alias("beyond"))
        following = _stored(ways.join(onward, "up").select(
            "node", F.col("further").alias("up"), F.least("low", "beyond").alias("low"), F.col("beyond").alias("root"),
            F.col("root").eqNullSafe(F.col("beyond")).alias("settled")))
        if following.where("NOT settled").isEmpty():
            return following.select(F.col("node").alias("case_id"), "root")
        ways = following.drop("settled")


def case_families(cases: DataFrame) -> DataFrame:
    """The family of each case: its smallest case_id, its number of cases and their earliest filing date.

    Two cases are related if one names the other as its parent or both name the same one, on record or not.
    Only cases on record count. Cases that name themselves and circles of parents are allowed.
    """
    members = cases.select("case_id", "filing_date").join(dispute_roots(cases), "case_id")
    families = members.groupBy("root").agg(F.min("case_id").alias("family_id"), F.count(F.lit(1)).alias("family_size"),
                                           F.min("filing_date").alias("first_filing_date"))
    return members.join(families, "root").select("case_id", "family_id", "family_size", "first_filing_date")
