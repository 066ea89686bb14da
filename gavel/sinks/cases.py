"""The normalised case store (Case, Party, Case_Parties) and the document store.

Appends are replay-safe: filings already stored (by ingest_date and case_id) are skipped, and
new keys continue above the store's largest. Each append is a load that readers see whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators import intake
from gavel.schemas import DOCUMENT, LANDED
from gavel.sinks import loads
from gavel.sinks.messages import JSON_OPTIONS

CASE_COLUMNS = ["case_key", "case_id", "case_number", "filing_date", "case_type_id", "court_id", "is_undertrial",
                "vulnerability_index", "urgency_score", "status", "estimated_duration_blocks", "ingest_date",
                "parent_case_id"]
DOCUMENT_COLUMNS = ["case_id", "ingest_date", "position", "doc_id", "document_type", "content", "version",
                    "uploaded_at"]
DOCUMENT_STORE = T.StructType(
    [T.StructField("case_id", T.StringType()), T.StructField("ingest_date", T.DateType()),
     T.StructField("position", T.IntegerType())] + DOCUMENT.fields)

CASE = T.StructType([T.StructField("case_key", T.LongType())] + [LANDED[name] for name in CASE_COLUMNS[1:]])
PARTY = T.StructType([T.StructField("party_key", T.LongType()), T.StructField("full_name", T.StringType()),
                      T.StructField("party_type", T.StringType())])
CASE_PARTY = T.StructType([T.StructField("case_key", T.LongType()), T.StructField("party_key", T.LongType())])


def write_case_tables(landed: DataFrame, path: str, documents: bool = False) -> None:
    """Append Case, Party and Case_Parties rows of filings not stored yet, keys above the largest ones.

    Only the arrival days of the new filings are searched for them. With `documents`, the filings' documents go
    into a fourth table, ``documents``, which readers see grow together with the others.
    """
    spark = landed.sparkSession
    done, tops = loads.last_commit(spark, path)
    fresh = landed
    if done:
        known = read_cases(spark, path, loads.days_of(landed, "ingest_date"))
        fresh = landed.join(known.select("ingest_date", "case_id"), ["ingest_date", "case_id"], "left_anti")
    starts = {key: tops.get(key, 0) for key in ("case_key", "party_key")}
    keys = intake.surrogate_keys(fresh, starts["case_key"], starts["party_key"]).cache()
    try:
        loads.write_load(intake.party_rows(fresh, keys), f"{path}/parties", done + 1)
        loads.write_load(intake.case_party_links(keys), f"{path}/case_parties", done + 1)
        loads.write_load(intake.case_rows(fresh, keys), f"{path}/cases", done + 1, day="ingest_date")
        if documents:
            loads.write_load(intake.explode_documents(fresh).select(*DOCUMENT_COLUMNS), f"{path}/documents", done + 1,
                             day="ingest_date", fmt="json", **JSON_OPTIONS)
    finally:
        keys.unpersist()
    loads.commit(spark, path, done + 1, {
        "case_key": loads.largest_key(spark, f"{path}/cases", done + 1, "case_key", starts["case_key"]),
        "party_key": loads.largest_key(spark, f"{path}/parties", done + 1, "party_key", starts["party_key"])})


def _read(spark: SparkSession, path: str, table: str, schema: T.StructType, days: loads.Days | None = None) -> DataFrame:
    return loads.read_loads(spark, f"{path}/{table}", schema, loads.last_commit(spark, path)[0], days)


def read_cases(spark: SparkSession, path: str, days: loads.Days | None = None) -> DataFrame:
    return _read(spark, path, "cases", CASE, days)


def read_parties(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, "parties", PARTY)


def read_case_parties(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, "case_parties", CASE_PARTY)


def read_filed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a case store that was written with them."""
    return loads.read_loads(spark, f"{path}/documents", DOCUMENT_STORE, loads.last_commit(spark, path)[0], fmt="json",
                            **JSON_OPTIONS).select(*DOCUMENT_COLUMNS)


def rows_by_day(spark: SparkSession, path: str) -> DataFrame:
    """How many cases, parties, case_parties and documents a reader finds of each arrival day (ingest_date).

    Parties and links belong to the day of their case. Each table is reduced to narrow keys before it is joined.
    """
    def rows(table: DataFrame, kind: str) -> DataFrame:
        return table.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind))

    cases = read_cases(spark, path).select("case_key", "ingest_date")
    links = read_case_parties(spark, path).join(cases, "case_key")
    parties = read_parties(spark, path).select("party_key").join(links, "party_key")
    kinds = {"cases": cases, "parties": parties, "case_parties": links, "documents": read_filed_documents(spark, path)}
    found = reduce(DataFrame.unionByName, [rows(table, kind) for kind, table in kinds.items()])
    return found.groupBy("ingest_date").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in kinds])


def write_case_documents(landed: DataFrame, path: str, fmt: str = "json") -> None:
    """Append one record per filed document not stored yet (by ingest_date, case_id, position).

    Only the months of the new filings' arrival are parsed to compare.
    """
    spark = landed.sparkSession
    done, _ = loads.last_commit(spark, path)
    docs = intake.explode_documents(landed)
    if done:
        key = ["ingest_date", "case_id", "position"]
        known = read_documents(spark, path, fmt, loads.days_of(landed, "ingest_date"))
        docs = docs.join(known.select(*key), key, "left_anti")
    loads.write_load(docs.select(*DOCUMENT_COLUMNS), path, done + 1, day="ingest_date", fmt=fmt, **_options(fmt))
    loads.commit(spark, path, done + 1)


def _options(fmt: str) -> dict:
    """JSON keeps microsecond timestamps in UTC and NULL fields; other formats need nothing."""
    return JSON_OPTIONS if fmt == "json" else {}


def read_documents(spark: SparkSession, path: str, fmt: str = "json", days: loads.Days | None = None) -> DataFrame:
    done, _ = loads.last_commit(spark, path)
    return loads.read_loads(spark, path, DOCUMENT_STORE, done, days, fmt, **_options(fmt)).select(*DOCUMENT_COLUMNS)
