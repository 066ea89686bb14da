"""Writers for the schedule store, the history and log audit trails, and the serving marts.

Every writer is replay-safe: running it again with the same input leaves the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from gavel.functions.numbering import number_within
from gavel.schemas import SCHEDULE, SCHEDULE_COLUMNS
from gavel.sinks import loads

TRIPLE = ["case_id", "scheduled_date", "created_at"]
LOG_COLUMNS = ["schedule_id", "case_id", "judge_id", "court_id", "scheduled_date", "start_time", "end_time",
               "created_at"]
LOG = T.StructType([T.StructField("schedule_id", T.LongType())] + [f for f in SCHEDULE.fields if f.name != "outcome"])


def stored(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.format(fmt).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _day_text(day) -> str:
    return (dt.date.fromisoformat(day) if isinstance(day, str) else day).isoformat()


def read_schedule_store(spark: SparkSession, path: str) -> DataFrame:
    """A schedule store partitioned by scheduled_date, with the schedule schema."""
    return spark.read.schema(SCHEDULE).parquet(path).select(*SCHEDULE_COLUMNS)


def overwrite_schedule_day(rows: DataFrame, path: str, day) -> None:
    """Replace the stored schedule of ``day`` with the rows of that date; other days stay as they are.

    The day's own folder is overwritten, so an empty input leaves the day empty instead of
    keeping a stale plan (a dynamic partition overwrite would not touch a day without rows).
    """
    d = _day_text(day)
    day_rows = rows.where(F.col("scheduled_date") == F.lit(d).cast("date")).drop("scheduled_date")
    day_rows.write.mode("overwrite").parquet(f"{path}/scheduled_date={d}")


def overwrite_schedule_days(rows: DataFrame, path: str) -> None:
    """Replace the stored schedule of every date present in ``rows`` (dynamic partition overwrite)."""
    (rows.select(*SCHEDULE_COLUMNS).repartitionByRange("scheduled_date", "case_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("scheduled_date").parquet(path))


def _triples_once(rows: DataFrame) -> DataFrame:
    """One row per (case_id, scheduled_date, created_at), NULL equal to NULL; which one stays is open."""
    others = [c for c in SCHEDULE_COLUMNS if c not in TRIPLE]
    kept = rows.groupBy(*TRIPLE).agg(F.first(F.struct(*others)).alias("kept"))
    return kept.select(*TRIPLE, "kept.*").select(*SCHEDULE_COLUMNS)


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    keys = stored.select(*TRIPLE)
    cond = [rows[c].eqNullSafe(keys[c]) for c in TRIPLE]
    return rows.join(keys, cond, "left_anti")


def append_schedule_history(rows: DataFrame, path: str) -> None:
    """Append rows whose (case_id, scheduled_date, created_at) the history does not hold yet.

    Only what the history holds for the days from the first to the last new one is compared.
    """
    spark = rows.sparkSession
    done, _ = loads.last_commit(spark, path)
    batch = _triples_once(rows.select(*SCHEDULE_COLUMNS))
    if done:
        batch = _not_stored(batch, read_schedule_history(spark, path, loads.days_of(rows, "scheduled_date")))
    loads.write_load(batch, path, done + 1, day="scheduled_date")
    loads.commit(spark, path, done + 1)


def read_schedule_history(spark: SparkSession, path: str, days: loads.Days | None = None) -> DataFrame:
    """The complete loads of the history."""
    return loads.read_loads(spark, path, SCHEDULE, loads.last_commit(spark, path)[0], days).select(*SCHEDULE_COLUMNS)


def append_schedule_log(rows: DataFrame, path: str) -> None:
    """Log rows (seven columns, no outcome) under new schedule ids above the log's largest. Stored as the history."""
    spark = rows.sparkSession
    done, keys = loads.last_commit(spark, path)
    batch = _triples_once(rows.select(*SCHEDULE_COLUMNS)).drop("outcome")
    if done:
        batch = _not_stored(batch, read_schedule_log(spark, path, loads.days_of(rows, "scheduled_date")))
    top = keys.get("schedule_id", 0)
    loads.write_load(number_within(batch, [], TRIPLE, "schedule_id", start=top), path, done + 1, day="scheduled_date")
    loads.commit(spark, path, done + 1, {"schedule_id": loads.largest_key(spark, path, done + 1, "schedule_id", top)})


def read_schedule_log(spark: SparkSession, path: str, days: loads.Days | None = None) -> DataFrame:
    """The complete loads of the log."""
    return loads.read_loads(spark, path, LOG, loads.last_commit(spark, path)[0], days).select(*LOG_COLUMNS)


def cluster_by_date(rows: DataFrame, path: str, column: str = "scheduled_date", tiebreak=()) -> None:
    """Write ``rows`` range-partitioned and sorted by ``column`` (NULLs first, together), so each
    file covers a contiguous date range and readers skip files by their min/max statistics.
    ``tiebreak`` columns let one busy date spread over several files."""
    keys = [F.col(column).asc_nulls_first()] + [F.col(c) for c in tiebreak]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


KPI_COLUMNS = ("fairness_index", "undertrial_percentage", "avg_delay_days", "adjournment_rate")
VERSION = "version"


def mart_kpis(kpis: DataFrame, path: str) -> None:
    """Load dated KPI rows as 32-bit floats; a rerun replaces the rows of the dates it covers.

    The mart is a small table (one row per date) kept as numbered versions under ``path``: an
    update reads the current version, drops the dates it brings, adds its rows and writes the
    next version sorted by date. A version counts once it is committed, so an interrupted update
    leaves the previous one in place, and the mart is created on first use.
    """
    spark = kpis.sparkSession
    rows = kpis.select(F.col("scheduled_date").alias("date"), *[F.col(c).cast("float").alias(c) for c in KPI_COLUMNS])
    current, _ = loads.last_commit(spark, path)
    if current:
        kept = read_kpi_mart(spark, path).join(rows.select("date"), "date", "left_anti")
        rows = kept.unionByName(rows)
    (rows.repartitionByRange("date").sortWithinPartitions("date")
     .write.mode("overwrite").parquet(f"{path}/{VERSION}={current + 1}"))
    loads.commit(spark, path, current + 1)


def read_kpi_mart(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the KPI mart."""
    columns = ", ".join(["date date", *[f"{c} float" for c in KPI_COLUMNS]])
    return spark.read.schema(columns).parquet(f"{path}/{VERSION}={loads.last_commit(spark, path)[0]}")


def mart_schedules_rows(rows: DataFrame) -> DataFrame:
    """Schedule mart rows: schedule_id 0 (the history carries none), ids widened to bigint."""
    return rows.select(
        F.lit(0).cast("long").alias("schedule_id"), "case_id",
        F.col("judge_id").cast("long").alias("judge_id"), F.col("court_id").cast("long").alias("court_id"),
        "scheduled_date", "start_time", "end_time", "outcome", "created_at")


def mart_cases_rows(register: DataFrame) -> DataFrame:
    """Case mart rows: the first ten register columns, ids bigint, scores float, duration smallint."""
    return register.select(
        "case_id", "case_number", "filing_date",
        F.col("case_type_id").cast("long").alias("case_type_id"), F.col("court_id").cast("long").alias("court_id"),
        "is_undertrial",
        F.col("vulnerability_index").cast("float").alias("vulnerability_index"),
        F.col("urgency_score").cast("float").alias("urgency_score"),
        "status", F.col("estimated_duration_blocks").cast("short").alias("estimated_duration_blocks"))


def mart_schedules(rows: DataFrame, path: str) -> None:
    """Replace the schedule mart, stored ordered and clustered by scheduled_date."""
    cluster_by_date(mart_schedules_rows(rows), path, "scheduled_date", tiebreak=("case_id",))


def mart_cases(register: DataFrame, path: str) -> None:
    """Replace the case mart, stored ordered and clustered by filing_date."""
    cluster_by_date(mart_cases_rows(register), path, "filing_date", tiebreak=("case_id",))


# SQL statements (DuckDB dialect, tables as views) of what the writers store, for cross-checking.
MART_SCHEDULES_SQL = """
SELECT CAST(0 AS BIGINT) AS schedule_id, case_id, CAST(judge_id AS BIGINT) AS judge_id, CAST(court_id AS BIGINT) AS court_id,
       scheduled_date, start_time, end_time, outcome, created_at FROM hearing_log
"""

MART_CASES_SQL = """
SELECT case_id, case_number, filing_date, CAST(case_type_id AS BIGINT) AS case_type_id, CAST(court_id AS BIGINT) AS court_id,
       is_undertrial, CAST(vulnerability_index AS FLOAT) AS vulnerability_index, CAST(urgency_score AS FLOAT) AS urgency_score,
       status, CAST(estimated_duration_blocks AS SMALLINT) AS estimated_duration_blocks FROM case_register
"""

CLUSTER_BY_DATE_SQL = "SELECT * FROM hearing_log"


def _kpi_mart_sql() -> str:
    from gavel.operators.kpis import DAILY_KPIS_SQL
    return f"""
SELECT scheduled_date AS date, CAST(fairness_index AS FLOAT) AS fairness_index,
       CAST(undertrial_percentage AS FLOAT) AS undertrial_percentage, CAST(avg_delay_days AS FLOAT) AS avg_delay_days,
       CAST(adjournment_rate AS FLOAT) AS adjournment_rate FROM ({DAILY_KPIS_SQL})
"""


def _day_sqls():
    from gavel.operators.hearings import LATEST_HEARING_DATE_SQL, SCHEDULE_SNAPSHOT_SQL
    from gavel.operators.kpis import DAILY_KPIS_SQL
    overwrite = f"SELECT * FROM ({SCHEDULE_SNAPSHOT_SQL}) WHERE scheduled_date = {LATEST_HEARING_DATE_SQL}"
    day_kpis = DAILY_KPIS_SQL.replace("hearing_log", "day_rows")
    refresh = f"""
WITH day_rows AS ({overwrite}), k AS ({day_kpis})
SELECT d.day AS date, CAST(coalesce(k.fairness_index, 1.0) AS FLOAT) AS fairness_index,
       CAST(coalesce(k.undertrial_percentage, 0.0) AS FLOAT) AS undertrial_percentage,
       CAST(coalesce(k.avg_delay_days, 0.0) AS FLOAT) AS avg_delay_days,
       CAST(coalesce(k.adjournment_rate, 0.0) AS FLOAT) AS adjournment_rate
FROM (SELECT {LATEST_HEARING_DATE_SQL} AS day) d LEFT JOIN k ON k.scheduled_date = d.day
"""
    return overwrite, refresh


MART_KPIS_SQL = _kpi_mart_sql()
OVERWRITE_SCHEDULE_DAY_SQL, REFRESH_MARTS_SQL = _day_sqls()
