"""Normalisation of landed filings into case, party, link and document records.

Integer keys are gapless sequences numbered by the distributed numbering helper, starting
above the current maximum of the store, so keys never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.numbering import number_within
from gavel.schemas import CASE_HEADER_FIELDS, FILING_SCALAR_NAMES


def case_header(landed: DataFrame) -> DataFrame:
    """case_id, ingest_date and the ten header scalars (no hearing gap, no arrays)."""
    return landed.select("case_id", "ingest_date", *CASE_HEADER_FIELDS)


def explode_parties(landed: DataFrame) -> DataFrame:
    """One row per party element: ingest_date, case_id, 1-based party_position, full_name, party_type."""
    rows = landed.select("ingest_date", "case_id", F.posexplode("parties").alias("_pos", "_p"))
    return rows.select("ingest_date", "case_id", (F.col("_pos") + 1).cast("int").alias("party_position"),
                       F.col("_p.full_name").alias("full_name"), F.col("_p.party_type").alias("party_type"))


def explode_documents(landed: DataFrame) -> DataFrame:
    """One row per document element: case_id, ingest_date, 1-based position and the decoded fields."""
    rows = landed.select("case_id", "ingest_date", F.posexplode("documents").alias("_pos", "_d"))
    return rows.select("case_id", "ingest_date", (F.col("_pos") + 1).cast("int").alias("position"),
                       "_d.doc_id", "_d.document_type", "_d.content", "_d.version", "_d.uploaded_at")


def case_keys(landed: DataFrame, start=0) -> DataFrame:
    """(ingest_date, case_id, case_key) with keys start+1..start+N."""
    return number_within(landed.select("ingest_date", "case_id"), [], ["ingest_date", "case_id"],
                         "case_key", start=start)


def surrogate_keys(landed: DataFrame, case_start=0, party_start=None, keys: DataFrame | None = None) -> DataFrame:
    """One row per party element (one with NULL party_position for a filing without parties):
    ingest_date, case_id, party_position, case_key, party_key. The starts are the stores' current
    maxima, as numbers or columns (scalar subqueries). ``keys`` (ingest_date, case_id, case_key) gives
    the cases keys they have already."""
    party_start = case_start if party_start is None else party_start
    keys = case_keys(landed, case_start) if keys is None else keys
    parties = explode_parties(landed).select("ingest_date", "case_id", "party_position")
    party_keys = number_within(parties, [], ["ingest_date", "case_id", "party_position"], "party_key",
                               start=party_start)
    return (keys.join(party_keys, ["ingest_date", "case_id"], "left")
            .select("ingest_date", "case_id", "party_position", "case_key", "party_key"))


def case_party_links(keys: DataFrame) -> DataFrame:
    """Case_Parties rows: case_key, party_key for every party element."""
    return keys.where(F.col("party_key").isNotNull()).select("case_key", "party_key")


def documents_with_keys(landed: DataFrame, keys: DataFrame) -> DataFrame:
    """Document rows stamped with their filing's case_key."""
    ck = keys.select("ingest_date", "case_id", "case_key").distinct()
    return explode_documents(landed).join(ck, ["ingest_date", "case_id"], "inner").select(
        "case_key", "ingest_date", "case_id", "position", "doc_id", "document_type", "content", "version",
        "uploaded_at")


def case_rows(landed: DataFrame, keys: DataFrame) -> DataFrame:
    """Case table rows: case_key, case_id, header fields and ingest_date."""
    ck = keys.select("ingest_date", "case_id", "case_key").distinct()
    return case_header(landed).join(ck, ["ingest_date", "case_id"], "inner").select(
        "case_key", "case_id", "case_number", "filing_date", "case_type_id", "court_id", "is_undertrial",
        "vulnerability_index", "urgency_score", "status", "estimated_duration_blocks", "ingest_date",
        "parent_case_id")


def party_rows(landed: DataFrame, keys: DataFrame) -> DataFrame:
    """Party table rows: party_key, full_name, party_type (incoming party ids are ignored)."""
    pk = keys.where(F.col("party_key").isNotNull()).select("ingest_date", "case_id", "party_position", "party_key")
    return explode_parties(landed).join(pk, ["ingest_date", "case_id", "party_position"], "inner").select(
        "party_key", "full_name", "party_type")


def latest_filings(landed: DataFrame) -> DataFrame:
    """Per case_id, the landed filing with the greatest (ingest_ts, msg_seq)."""
    w = Window.partitionBy("case_id").orderBy(F.col("ingest_ts").desc(), F.col("msg_seq").desc())
    return landed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_case_register(register: DataFrame, landed: DataFrame) -> DataFrame:
    """The register with each filed case replaced by its latest landed version (values as filed)."""
    latest = latest_filings(landed).select(*FILING_SCALAR_NAMES)
    kept = register.select(*FILING_SCALAR_NAMES).join(latest.select("case_id"), "case_id", "left_anti")
    return kept.unionByName(latest)


# SQL statements (DuckDB dialect, tables as views) of the results, for cross-checking.
def _intake_sql():
    from gavel.sources.filings import LANDED_FILINGS_SQL as landed
    header = ", ".join(CASE_HEADER_FIELDS)
    case_header_sql = f"SELECT case_id, ingest_date, {header} FROM ({landed})"
    parties_sql = f"""
SELECT ingest_date, case_id, CAST(p.pos AS INTEGER) AS party_position, p.e.full_name AS full_name,
       p.e.party_type AS party_type
FROM ({landed}) l, LATERAL (SELECT unnest(l.parties) AS e, generate_subscripts(l.parties, 1) AS pos) p
"""
    documents_sql = f"""
SELECT case_id, ingest_date, CAST(d.pos AS INTEGER) AS position, d.e.doc_id AS doc_id, d.e.document_type AS document_type,
       d.e.content AS content, d.e.version AS version, d.e.uploaded_at AS uploaded_at
FROM ({landed}) l, LATERAL (SELECT unnest(l.documents) AS e, generate_subscripts(l.documents, 1) AS pos) d
"""
    scalars = ", ".join(FILING_SCALAR_NAMES)
    upsert_sql = f"""
WITH latest AS (
  SELECT {scalars} FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ingest_ts DESC, msg_seq DESC) AS rn
                         FROM ({landed})) WHERE rn = 1)
SELECT {scalars} FROM case_register WHERE case_id NOT IN (SELECT case_id FROM latest)
UNION ALL SELECT * FROM latest
"""
    return case_header_sql, parties_sql, documents_sql, upsert_sql


CASE_HEADER_SQL, EXPLODE_PARTIES_SQL, CASE_DOCUMENTS_SQL, UPSERT_CASE_REGISTER_SQL = _intake_sql()
