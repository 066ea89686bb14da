"""Fixed schemas of the court-docket data model (no inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

PARTY = T.StructType([
    T.StructField("party_id", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("party_type", T.StringType()),
])

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

# The twelve scalar fields of a filing, in their published order, with their types.
FILING_SCALARS = [
    ("case_id", T.StringType()),
    ("case_number", T.StringType()),
    ("filing_date", T.DateType()),
    ("case_type_id", T.IntegerType()),
    ("court_id", T.IntegerType()),
    ("is_undertrial", T.BooleanType()),
    ("vulnerability_index", T.DoubleType()),
    ("urgency_score", T.DoubleType()),
    ("status", T.StringType()),
    ("estimated_duration_blocks", T.IntegerType()),
    ("last_hearing_gap_days", T.IntegerType()),
    ("parent_case_id", T.StringType()),
]
FILING_SCALAR_NAMES = [name for name, _ in FILING_SCALARS]

FILING = T.StructType(
    [T.StructField(n, t) for n, t in FILING_SCALARS]
    + [T.StructField("parties", T.ArrayType(PARTY)), T.StructField("documents", T.ArrayType(DOCUMENT))]
)

# A landed filing: the decoded filing plus where and when it arrived.
LANDED = T.StructType(
    FILING.fields
    + [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED.fields]

MESSAGE = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# A message that cannot become a filing, with the reason and its raw bytes.
QUARANTINE = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

# Case table header: ten scalars of a filing (no hearing gap, no arrays).
CASE_HEADER_FIELDS = [
    "case_number", "filing_date", "case_type_id", "court_id", "is_undertrial",
    "vulnerability_index", "urgency_score", "status", "estimated_duration_blocks", "parent_case_id",
]

SCHEDULE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("judge_id", T.IntegerType()),
    T.StructField("court_id", T.IntegerType()),
    T.StructField("scheduled_date", T.DateType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
SCHEDULE_COLUMNS = [f.name for f in SCHEDULE.fields]

CASE_REGISTER = T.StructType([T.StructField(n, t) for n, t in FILING_SCALARS])
CASE_REGISTER_COLUMNS = [f.name for f in CASE_REGISTER.fields]

KPI = T.StructType([
    T.StructField("scheduled_date", T.DateType()),
    T.StructField("fairness_index", T.DoubleType()),
    T.StructField("undertrial_percentage", T.DoubleType()),
    T.StructField("avg_delay_days", T.DoubleType()),
    T.StructField("adjournment_rate", T.DoubleType()),
])

KPI_MART = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("fairness_index", T.FloatType()),
    T.StructField("undertrial_percentage", T.FloatType()),
    T.StructField("avg_delay_days", T.FloatType()),
    T.StructField("adjournment_rate", T.FloatType()),
])

TABLES = {
    "courts": T.StructType([
        T.StructField("court_id", T.IntegerType()), T.StructField("court_name", T.StringType()),
        T.StructField("location", T.StringType()), T.StructField("level", T.StringType()),
        T.StructField("specialization", T.StringType()),
    ]),
    "judges": T.StructType([
        T.StructField("judge_id", T.IntegerType()), T.StructField("full_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()), T.StructField("specialization", T.StringType()),
    ]),
    "case_types": T.StructType([
        T.StructField("case_type_id", T.IntegerType()), T.StructField("type_name", T.StringType()),
    ]),
    "court_holidays": T.StructType([
        T.StructField("holiday_date", T.DateType()), T.StructField("description", T.StringType()),
    ]),
    "judge_leave": T.StructType([
        T.StructField("judge_id", T.IntegerType()), T.StructField("leave_date", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]),
    "lawyers": T.StructType([
        T.StructField("lawyer_id", T.LongType()), T.StructField("full_name", T.StringType()),
        T.StructField("bar_registration_number", T.StringType()), T.StructField("lawyer_type", T.StringType()),
    ]),
    "case_lawyers": T.StructType([
        T.StructField("case_id", T.StringType()), T.StructField("lawyer_id", T.LongType()),
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    ]),
    "case_register": CASE_REGISTER,
    "hearing_log": SCHEDULE,
    "filing_messages": MESSAGE,
}
