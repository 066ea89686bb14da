"""Decoding and validation of broker messages that carry case filings.

A message is valid when its value is UTF-8, parses as one JSON object and holds a non-empty
string ``case_id``. Fields are read by name; a field that is absent, JSON null or of another JSON
type decodes to NULL (a JSON integer is accepted where a double is expected). ``filing_date`` must
be ``YYYY-MM-DD``; ``uploaded_at`` is ISO-8601 and read as UTC when it has no zone. Strings are
kept exactly; unknown fields are ignored.

Parsing uses Spark's VARIANT type (``try_parse_json``) so the JSON type of every field can be
checked before it is cast: Spark's typed JSON reader would silently turn ``3`` into ``"3"`` for a
string field and accept ``"3"`` nowhere consistently. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import utc_date
from gavel.schemas import FILING, FILING_SCALARS, LANDED_COLUMNS

# Quarantine reasons, in the order they are tested.
REASONS = ("encoding", "parse", "shape", "no_case_id")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ZONED_TIME = r":[0-9]{2}([.][0-9]+)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _json_type(v: str, path: str) -> str:
    return f"schema_of_variant(variant_get({v}, '{path}'))"


def _field(v: str, path: str, kind: str) -> str:
    """SQL for one typed field of a variant, NULL unless the JSON value has the expected type."""
    t = _json_type(v, path)
    if kind == "string":
        return f"CASE WHEN {t} = 'STRING' THEN variant_get({v}, '{path}', 'string') END"
    if kind == "int":
        return f"CASE WHEN {t} = 'BIGINT' THEN try_variant_get({v}, '{path}', 'int') END"
    if kind == "double":
        return (f"CASE WHEN {t} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL%' "
                f"THEN try_variant_get({v}, '{path}', 'double') END")
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN variant_get({v}, '{path}', 'boolean') END"
    if kind == "date":
        s = f"variant_get({v}, '{path}', 'string')"
        # The length rules out a line break at the end, before which $ matches too.
        return f"CASE WHEN {t} = 'STRING' AND length({s}) = 10 AND {s} RLIKE '{_DATE_TEXT}' THEN try_cast({s} AS DATE) END"
    if kind == "timestamp":
        s = f"variant_get({v}, '{path}', 'string')"
        zoned = (f"CASE WHEN {s} RLIKE '{_ZONED_TIME}' THEN {s} WHEN {s} RLIKE '{_DATE_TEXT}' THEN concat({s}, 'T00:00:00Z') "
                 f"ELSE concat({s}, 'Z') END")
        return f"CASE WHEN {t} = 'STRING' THEN try_cast({zoned} AS TIMESTAMP) END"
    raise ValueError(kind)


_KIND = {"StringType()": "string", "IntegerType()": "int", "DoubleType()": "double",
         "BooleanType()": "boolean", "DateType()": "date", "TimestampType()": "timestamp"}


def _kind(dtype) -> str:
    return _KIND[repr(dtype)]


def _struct_array(v: str, path: str, element_type) -> str:
    fields = ", ".join(f"'{f.name}', {_field('e', '$.' + f.name, _kind(f.dataType))}"
                       for f in element_type.fields)
    return f"transform(try_variant_get({v}, '{path}', 'array<variant>'), e -> named_struct({fields}))"


def _filing_columns(v: str) -> list[Column]:
    cols = [F.expr(_field(v, f"$.{name}", _kind(dtype))).alias(name) for name, dtype in FILING_SCALARS]
    for f in FILING.fields[len(FILING_SCALARS):]:
        cols.append(F.expr(_struct_array(v, f"$.{f.name}", f.dataType.elementType)).alias(f.name))
    return cols


def spread(messages: DataFrame) -> DataFrame:
    """The messages, spread over the cluster's cores when their files give fewer splits
    (decoding is CPU-bound and per message)."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(cores) if messages.rdd.getNumPartitions() < cores else messages


def classify_messages(messages: DataFrame) -> DataFrame:
    """One row per message: msg_seq, ingest_ts, ingest_date, raw value, the parsed variant and the reason
    it is rejected (NULL when valid)."""
    text = F.col("value").cast("string")
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = messages.select(
        "msg_seq", "ingest_ts", F.col("value").alias("raw"),
        F.coalesce(F.expr("is_valid_utf8(CAST(value AS STRING))"), F.lit(True)).alias("_utf8"),
        text.alias("_text"),
    ).withColumn("_list", F.when(F.col("_utf8"), F.expr("try_parse_json(concat('[', _text, ',\"', md5(_text), '\"]'))")))
    # The text is one JSON value if it is the first of exactly two elements: the parser itself
    # ignores what follows a value. The second is the text's own checksum, which it cannot hold.
    # The last of repeated field names wins.
    alone = F.expr("try_variant_get(_list, '$[1]', 'string') = md5(_text) AND variant_get(_list, '$[2]') IS NULL")
    staged = staged.withColumn("_v", F.when(alone, F.expr("variant_get(_list, '$[0]')"))).drop("_list")
    is_object = F.expr("schema_of_variant(_v) LIKE 'OBJECT%'")
    case_id = F.expr(_field("_v", "$.case_id", "string"))
    reason = (
        F.when(~F.col("_utf8"), F.lit("encoding"))
        .when(F.col("_v").isNull(), F.lit("parse"))
        .when(~is_object, F.lit("shape"))
        .when(F.coalesce(F.length(case_id), F.lit(0)) == 0, F.lit("no_case_id"))
    )
    return staged.select(
        "msg_seq", "ingest_ts", utc_date("ingest_ts").alias("ingest_date"), "raw", "_v", reason.alias("reason"),
    )


def decode_with_reasons(messages: DataFrame) -> DataFrame:
    """Every message with its raw bytes, its quarantine reason (NULL when valid), ``is_valid`` and
    the decoded filing columns (NULL for invalid messages): one parse serves both outputs."""
    staged = classify_messages(messages)
    valid = F.col("reason").isNull()
    # Nulling the variant of an invalid message makes every decoded field NULL.
    out = staged.withColumn("_v", F.when(valid, F.col("_v")))
    return out.select("msg_seq", "ingest_ts", "ingest_date", "raw", "reason", valid.alias("is_valid"),
                      *_filing_columns("_v"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded into filing columns, with ``is_valid``; invalid ones have NULL fields."""
    return decode_with_reasons(messages).drop("raw", "reason")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot become filings, with the first reason that applies and the raw bytes."""
    return classify_messages(messages).where(F.col("reason").isNotNull()).select(
        "msg_seq", "ingest_ts", "reason", "raw")


def valid_filings(messages: DataFrame) -> DataFrame:
    """Decoded valid filings, one per message (repeats included)."""
    return decode_messages(messages).where("is_valid").drop("is_valid")


def first_arrivals(filings: DataFrame) -> DataFrame:
    """Landed filings: per (ingest_date, case_id), the copy with the smallest (ingest_ts, msg_seq).

    ``row_number() == 1`` lets Spark apply a partial group limit before the shuffle, so a case
    redelivered many times sends one row per map task, not every copy. Rows with an ``is_valid``
    column are kept only when valid; that test is applied after the window on purpose: a filter
    on a decoded column would otherwise be pushed down to the scan and parse every message twice.
    For the same reason cases are grouped by an expression: conditions on case_id, such as those of a
    later join, then stay above the window.
    """
    w = Window.partitionBy("ingest_date", F.coalesce("case_id", F.lit(""))).orderBy("ingest_ts", "msg_seq")
    keep = F.col("_rn") == 1
    if "is_valid" in filings.columns:
        keep = keep & F.col("is_valid")
    return filings.withColumn("_rn", F.row_number().over(w)).where(keep).select(*LANDED_COLUMNS)


def landed_filings(messages: DataFrame) -> DataFrame:
    """The live zone's content computed in one batch from the messages. Invalid messages have a
    NULL case_id, so they never share a window group with a valid filing."""
    return first_arrivals(decode_messages(messages))


# SQL (DuckDB dialect, tables as views) stating every message decoded, for cross-checking the
# decoder with an independent JSON implementation.
DECODED_MESSAGES_SQL = r"""
WITH txt AS (
  SELECT msg_seq, ingest_ts, CAST(ingest_ts AS DATE) AS ingest_date, TRY(decode(value)) AS s FROM filing_messages),
js AS (
  SELECT *, CASE WHEN json_valid(s) THEN CAST(s AS JSON) END AS j FROM txt),
typed AS (
  SELECT *, json_type(j) = 'OBJECT' AND json_type(j, '$.case_id') = 'VARCHAR'
            AND length(json_extract_string(j, '$.case_id')) > 0 AS is_valid FROM js),
o AS (SELECT msg_seq, ingest_ts, ingest_date, is_valid, CASE WHEN is_valid THEN j END AS j FROM typed)
SELECT msg_seq, ingest_ts, ingest_date, coalesce(is_valid, false) AS is_valid,
  CASE WHEN json_type(j, '$.case_id') = 'VARCHAR' THEN json_extract_string(j, '$.case_id') END AS case_id,
  CASE WHEN json_type(j, '$.case_number') = 'VARCHAR' THEN json_extract_string(j, '$.case_number') END AS case_number,
  CASE WHEN json_type(j, '$.filing_date') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(j, '$.filing_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(json_extract_string(j, '$.filing_date') AS DATE) END AS filing_date,
  CASE WHEN json_type(j, '$.case_type_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.case_type_id') AS INTEGER) END AS case_type_id,
  CASE WHEN json_type(j, '$.court_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.court_id') AS INTEGER) END AS court_id,
  CASE WHEN json_type(j, '$.is_undertrial') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_undertrial') AS BOOLEAN) END AS is_undertrial,
  CASE WHEN json_type(j, '$.vulnerability_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.vulnerability_index') AS DOUBLE) END AS vulnerability_index,
  CASE WHEN json_type(j, '$.urgency_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.urgency_score') AS DOUBLE) END AS urgency_score,
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
  CASE WHEN json_type(j, '$.estimated_duration_blocks') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.estimated_duration_blocks') AS INTEGER) END AS estimated_duration_blocks,
  CASE WHEN json_type(j, '$.last_hearing_gap_days') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.last_hearing_gap_days') AS INTEGER) END AS last_hearing_gap_days,
  CASE WHEN json_type(j, '$.parent_case_id') = 'VARCHAR' THEN json_extract_string(j, '$.parent_case_id') END AS parent_case_id,
  CASE WHEN json_type(j, '$.parties') = 'ARRAY' THEN list_transform(json_extract(j, '$.parties[*]'), lambda e: {
    'party_id': CASE WHEN json_type(e, '$.party_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.party_id') AS INTEGER) END,
    'full_name': CASE WHEN json_type(e, '$.full_name') = 'VARCHAR' THEN json_extract_string(e, '$.full_name') END,
    'party_type': CASE WHEN json_type(e, '$.party_type') = 'VARCHAR' THEN json_extract_string(e, '$.party_type') END}) END AS parties,
  CASE WHEN json_type(j, '$.documents') = 'ARRAY' THEN list_transform(json_extract(j, '$.documents[*]'), lambda e: {
    'doc_id': CASE WHEN json_type(e, '$.doc_id') = 'VARCHAR' THEN json_extract_string(e, '$.doc_id') END,
    'document_type': CASE WHEN json_type(e, '$.document_type') = 'VARCHAR' THEN json_extract_string(e, '$.document_type') END,
    'content': CASE WHEN json_type(e, '$.content') = 'VARCHAR' THEN json_extract_string(e, '$.content') END,
    'version': CASE WHEN json_type(e, '$.version') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.version') AS INTEGER) END,
    'uploaded_at': CASE WHEN json_type(e, '$.uploaded_at') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.uploaded_at') AS TIMESTAMPTZ) END}) END AS documents
FROM o
"""

# SQL of the quarantine list.
QUARANTINE_SQL = r"""
WITH txt AS (SELECT msg_seq, ingest_ts, value, TRY(decode(value)) AS s FROM filing_messages),
js AS (SELECT *, CASE WHEN json_valid(s) THEN CAST(s AS JSON) END AS j FROM txt),
r AS (
  SELECT msg_seq, ingest_ts, value AS raw,
    CASE WHEN s IS NULL AND value IS NOT NULL THEN 'encoding'
         WHEN j IS NULL THEN 'parse'
         WHEN json_type(j) <> 'OBJECT' THEN 'shape'
         WHEN json_type(j, '$.case_id') IS DISTINCT FROM 'VARCHAR'
              OR length(json_extract_string(j, '$.case_id')) = 0 THEN 'no_case_id' END AS reason
  FROM js)
SELECT msg_seq, ingest_ts, reason, raw FROM r WHERE reason IS NOT NULL
"""

# SQL of the landed filings (first copy per arrival day and case).
LANDED_FILINGS_SQL = (
    "SELECT " + ", ".join(LANDED_COLUMNS) + " FROM (SELECT *, row_number() OVER ("
    "PARTITION BY ingest_date, case_id ORDER BY ingest_ts, msg_seq) AS rn FROM ("
    + DECODED_MESSAGES_SQL + ") WHERE is_valid) WHERE rn = 1"
)

# SQL of one arrival day of the live zone: the latest arrival day, the default of the scan job.
SCAN_LIVE_FILINGS_SQL = (
    "WITH l AS (" + LANDED_FILINGS_SQL + ") SELECT * FROM l WHERE ingest_date = (SELECT max(ingest_date) FROM l)"
)
