"""Runnable jobs: one function per query, each taking a session and the folder of the tables.

Jobs that write (live zone, stores, marts, dockets) write under a fresh folder of the shared
storage root (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import (adjournment, allocation, backlog, counsel, cover, docket, families, hearings as H, integrity, intake, kpis, labels,
                             pending, priority, reports, store_checks, versions)
from gavel.schemas import QUARANTINE, SCHEDULE_COLUMNS
from gavel.session import fresh_folder
from gavel.sinks import messages as msg
from gavel.sinks import store
from gavel.sources import filings, live_zone, tables as T

# Look-back of the dashboard's recent-hearings views, in days.
LOOKBACK_DAYS = 30

# The bulky parts of a filing, which ranking and planning do not read.
NESTED = ("parties", "documents")


def _latest_hearing_date(spark: SparkSession, root: str):
    """Default as-of day of dashboard and store jobs: the latest hearing date on record."""
    return T.hearing_log(spark, root).agg(F.max("scheduled_date")).first()[0]


# --- intake -----------------------------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return filings.spread(T.filing_messages(spark, root))


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """The landed filings, decoded as they are read; for jobs that read them once."""
    return filings.landed_filings(_messages(spark, root))


def landed(spark: SparkSession, root: str, without: tuple[str, ...] = ()) -> DataFrame:
    """The landed filings, decoded once and kept as a table for the rest of the job (as the
    planning run reads the live zone rather than the broker), without the columns it does not need."""
    path = fresh_folder(spark, "landed")
    rows = decoded(spark, root).drop(*without)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_filing_stream(spark, root):
    return filings.decode_messages(_messages(spark, root))


def validate_filings(spark, root, quarantine_path: str | None = None):
    bad = filings.quarantine(_messages(spark, root))
    path = quarantine_path or fresh_folder(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE).parquet(path)


def land_filings(spark, root, live_path: str | None = None):
    path = live_path or fresh_folder(spark, "live")
    live_zone.land(filings.landed_filings(_messages(spark, root)), path)
    return live_zone.read_live(spark, path)


def scan_live_filings(spark, root, day=None, live_path: str | None = None):
    """A live zone at ``live_path`` is only read; without one the filings are landed first."""
    path = live_path or fresh_folder(spark, "live")
    if not live_path:
        live_zone.land(filings.landed_filings(_messages(spark, root)), path)
    day = day or live_zone.read_live(spark, path).agg(F.max("ingest_date")).first()[0]
    return live_zone.scan_live_filings(spark, path, day)


def publish_filings(spark, root, target: str | None = None, fmt: str = "parquet"):
    path = target or fresh_folder(spark, "filing-topic")
    msg.publish(msg.encode_filings(landed(spark, root)), path, fmt=fmt)
    return spark.read.parquet(path).select("key", "value")


def upsert_case_register(spark, root, target: str | None = None):
    merged = intake.upsert_case_register(T.case_register(spark, root), landed(spark, root))
    path = target or fresh_folder(spark, "case-register")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(T.TABLES["case_register"]).parquet(path)


def case_header(spark, root):
    return intake.case_header(decoded(spark, root))


def surrogate_keys(spark, root, start: int = 0):
    return intake.surrogate_keys(landed(spark, root), start)


def explode_parties(spark, root):
    return intake.explode_parties(decoded(spark, root))


def case_party_links(spark, root):
    return intake.case_party_links(intake.surrogate_keys(landed(spark, root)))


def explode_documents(spark, root):
    rows = landed(spark, root)
    return intake.documents_with_keys(rows, intake.surrogate_keys(rows))


def write_case_tables(spark, root, store_path: str | None = None):
    from gavel.sinks import cases as case_store
    path = store_path or fresh_folder(spark, "case-store")
    rows = landed(spark, root)
    case_store.write_case_tables(rows, path)
    return case_store.read_cases(spark, path)


def write_case_documents(spark, root, store_path: str | None = None, fmt: str = "json"):
    from gavel.sinks import cases as case_store
    path = store_path or fresh_folder(spark, "document-store")
    rows = landed(spark, root)
    case_store.write_case_documents(rows, path, fmt)
    return case_store.read_documents(spark, path, fmt)


def load_filing_days(spark, root, store_path: str | None = None):
    """Load the filings that the case stores lack, and count what readers find there of each arrival day."""
    from gavel.sinks import cases as case_store
    path = store_path or fresh_folder(spark, "filing-days")
    case_store.write_case_tables(landed(spark, root), path, documents=True)
    return case_store.rows_by_day(spark, path)


# --- scoring ----------------------------------------------------------------------------------

# Case table columns as the scoring step presents them: the score inputs last.
SCORING_COLUMNS = ["case_id", "case_number", "filing_date", "case_type_id", "court_id", "is_undertrial",
                   "vulnerability_index", "urgency_score", "status", "estimated_duration_blocks", "parent_case_id",
                   "last_hearing_gap_days"]


def require_columns(spark, root):
    return priority.require_columns(T.case_register(spark, root)).select(*SCORING_COLUMNS)


def priority_score(spark, root):
    return priority.with_priority_score(T.case_register(spark, root)).select(*SCORING_COLUMNS, "priority_score")


def priority_queue(spark, root):
    return priority.priority_queue(landed(spark, root, NESTED))


def top_priority_per_day(spark, root, k: int = 10):
    return priority.top_priority_per_day(decoded(spark, root), k)


# --- KPIs -------------------------------------------------------------------------------------

def filter_undertrial(spark, root):
    return kpis.filter_undertrial(T.case_register(spark, root))


def join_schedule_cases(spark, root):
    return kpis.join_schedule_cases(T.hearing_log(spark, root), T.case_register(spark, root))


def filter_heard_within(spark, root, n: int = kpis.TIMELY_DAYS):
    return kpis.filter_heard_within(join_schedule_cases(spark, root), n)


def filter_adjourned(spark, root):
    return H.filter_adjourned(T.hearing_log(spark, root))


def judge_case_counts(spark, root):
    return kpis.judge_case_counts(T.hearing_log(spark, root))


def workload_moments(spark, root):
    return kpis.workload_moments(T.hearing_log(spark, root))


def fairness_index(spark, root):
    return kpis.fairness_index(T.hearing_log(spark, root))


def fairness_metrics(spark, root):
    return kpis.fairness_metrics(T.hearing_log(spark, root))


def undertrial_percentage(spark, root):
    return kpis.undertrial_percentage(T.hearing_log(spark, root), T.case_register(spark, root))


def avg_delay_days(spark, root):
    return kpis.avg_delay_days(T.hearing_log(spark, root), T.case_register(spark, root))


def adjournment_rate(spark, root):
    return kpis.adjournment_rate(T.hearing_log(spark, root))


def daily_kpis(spark, root):
    return kpis.daily_kpis(T.hearing_log(spark, root), T.case_register(spark, root))


def _last_day_kpis(spark, root):
    """The KPIs of the latest hearing date only."""
    log = T.hearing_log(spark, root)
    last = log.where(F.col("scheduled_date") == log.agg(F.max("scheduled_date")).scalar())
    return kpis.daily_kpis(last, T.case_register(spark, root))


def latest_kpis(spark, root):
    return kpis.latest_kpis(_last_day_kpis(spark, root))


def kpi_header(spark, root):
    return kpis.kpi_header(_last_day_kpis(spark, root))


# --- hearing history and dashboard ------------------------------------------------------------

def scan_history(spark, root):
    return T.hearing_log(spark, root)


def scan_schedule_day(spark, root, day=None):
    day = day or _latest_hearing_date(spark, root)
    return T.hearing_log(spark, root).where(F.col("scheduled_date") == F.lit(day))


def scan_resources(spark, root):
    c = T.courts(spark, root).select(F.lit("court").alias("kind"), F.col("court_id").alias("id"))
    j = T.judges(spark, root).select(F.lit("judge").alias("kind"), F.col("judge_id").alias("id"))
    return c.unionByName(j)


def schedule_snapshot(spark, root):
    return H.schedule_snapshot(T.hearing_log(spark, root))


def filter_recent(spark, root, as_of=None, days: int = LOOKBACK_DAYS):
    as_of = as_of or _latest_hearing_date(spark, root)
    return H.filter_recent(T.hearing_log(spark, root), as_of, days)


def filter_present(spark, root, column: str = "scheduled_date"):
    return H.filter_present(T.hearing_log(spark, root), column)


def default_outcomes(spark, root, target: str | None = None):
    path = target or fresh_folder(spark, "schedule-version")
    H.default_outcomes(T.hearing_log(spark, root)).write.mode("overwrite").parquet(path)
    return store.read_schedule_store(spark, path)


def court_overlaps(spark, root):
    return H.court_overlaps(T.hearing_log(spark, root))


def judge_conflicts(spark, root):
    return H.judge_conflicts(T.hearing_log(spark, root))


def counsel_cause_list(spark, root):
    return counsel.counsel_cause_list(T.hearing_log(spark, root), T.case_lawyers(spark, root))


def hearings_as_planned(spark, root):
    return versions.hearings_as_planned(T.hearing_log(spark, root), T.case_register(spark, root), decoded(spark, root))


def case_backlog(spark, root):
    return pending.case_backlog(T.case_register(spark, root), T.hearing_log(spark, root))


def case_families(spark, root):
    return families.case_families(T.case_register(spark, root))


def cover_leave(spark, root):
    return cover.cover_leave(T.hearing_log(spark, root), T.judges(spark, root), T.judge_leave(spark, root),
                             T.court_holidays(spark, root))


def adjournment_risk(spark, root, as_of=adjournment.DEFAULT_AS_OF):
    return adjournment.adjournment_risk(T.hearing_log(spark, root), T.case_register(spark, root), as_of)


def delay_by_case_type(spark, root):
    return reports.delay_by_case_type(T.hearing_log(spark, root), T.case_register(spark, root))


def hearing_gaps(spark, root):
    return reports.hearing_gaps(T.hearing_log(spark, root), T.case_register(spark, root))


def lawyer_caseload(spark, root, as_of=None):
    """``as_of`` defaults to the latest start of an appointment on record."""
    appointments = T.case_lawyers(spark, root)
    as_of = as_of or appointments.agg(F.max("start_date")).first()[0]
    return reports.lawyer_caseload(appointments, as_of)


def court_distribution(spark, root):
    return reports.court_distribution(T.hearing_log(spark, root))


def judge_workload_trend(spark, root, as_of=None, days: int = LOOKBACK_DAYS):
    as_of = as_of or _latest_hearing_date(spark, root)
    return reports.judge_workload_trend(T.hearing_log(spark, root), as_of, days)


def outcome_counts(spark, root):
    return reports.outcome_counts(T.hearing_log(spark, root))


def outcome_shares(spark, root):
    return reports.outcome_shares(T.hearing_log(spark, root))


def delay_box_stats(spark, root):
    return reports.delay_box_stats(T.hearing_log(spark, root), T.case_register(spark, root))


def delay_quantiles_approx(spark, root):
    return reports.delay_quantiles_approx(T.hearing_log(spark, root), T.case_register(spark, root))


def label_cases(spark, root):
    return labels.label_cases(T.hearing_log(spark, root), T.case_register(spark, root), T.case_types(spark, root))


def label_judges_courts(spark, root):
    return labels.label_judges_courts(T.hearing_log(spark, root), T.judges(spark, root), T.courts(spark, root))


def daily_docket(spark, root, target: str | None = None):
    rows = docket.daily_docket(T.hearing_log(spark, root), T.case_register(spark, root),
                               T.case_types(spark, root), T.judges(spark, root), T.courts(spark, root))
    path = target or fresh_folder(spark, "dockets")
    docket.write_dockets(rows, path)
    return docket.read_dockets(spark, path)


# --- integrity --------------------------------------------------------------------------------

def _tables(spark, root, names):
    return {n: T.read_table(spark, root, n) for n in names}


def check_unique(spark, root):
    return integrity.check_unique(_tables(spark, root, {t for t, _, _ in integrity.DECLARED_KEYS}))


def check_foreign_keys(spark, root):
    names = {r[0] for r in integrity.DECLARED_REFERENCES} | {r[2] for r in integrity.DECLARED_REFERENCES}
    return integrity.check_foreign_keys(_tables(spark, root, names))


def check_columns(spark, root):
    return integrity.check_columns(_tables(spark, root, {r[0] for r in integrity.column_rules()}))


# --- allocation -------------------------------------------------------------------------------

def working_days(spark, root, from_date=allocation.DEFAULT_FROM, to_date=allocation.DEFAULT_TO):
    return allocation.working_days(T.court_holidays(spark, root), from_date, to_date)


def available_judges(spark, root, from_date=allocation.DEFAULT_FROM, to_date=allocation.DEFAULT_TO):
    return allocation.available_judges(T.court_holidays(spark, root), T.judges(spark, root),
                                       T.judge_leave(spark, root), from_date, to_date)


def candidate_slots(spark, root):
    return allocation.candidate_slots(T.courts(spark, root))


def free_slots(spark, root):
    return allocation.free_slots(T.courts(spark, root), T.hearing_log(spark, root))


def _resources(spark, root):
    return (T.courts(spark, root), T.judges(spark, root), T.court_holidays(spark, root), T.judge_leave(spark, root))


def allocate_slots(spark, root):
    courts, judges, holidays, leave = _resources(spark, root)
    return allocation.allocate_slots(landed(spark, root, NESTED), courts, judges, holidays, leave)


def assign_judges(spark, root):
    courts, judges, holidays, leave = _resources(spark, root)
    return allocation.schedule_rows(allocation.allocate(landed(spark, root, NESTED), courts, judges, holidays, leave))


def placement_status(spark, root):
    courts, judges, holidays, leave = _resources(spark, root)
    rows = landed(spark, root)
    return allocation.placement_status(rows, allocation.allocate_slots(rows, courts, judges, holidays, leave))


def judge_hours(spark, root):
    return allocation.judge_hours(T.judges(spark, root), assign_judges(spark, root))


def labelled_schedule(spark, root):
    from gavel.plans.planning import labelled_schedule as build
    courts, judges, holidays, leave = _resources(spark, root)
    return build(landed(spark, root, NESTED), courts, judges, holidays, leave, T.case_types(spark, root))


def plan_backlog(spark, root, from_date=backlog.DEFAULT_FROM, to_date=backlog.DEFAULT_TO):
    return backlog.plan_backlog(T.case_register(spark, root), *_resources(spark, root), from_date, to_date)


def check_written_stores(spark, root, stores_path: str | None = None):
    """Without ``stores_path`` the stores are written first. There, the schedule log lies in ``schedule_log``
    beside the tables of the case store."""
    from gavel.sinks import cases as case_store
    courts, judges, holidays, leave = _resources(spark, root)
    rows = landed(spark, root, ("documents",))
    planned = fresh_folder(spark, "planned")
    allocation.schedule_rows(allocation.allocate(rows, courts, judges, holidays, leave)).write.parquet(planned)
    schedule = store.read_schedule_store(spark, planned)
    path = stores_path or fresh_folder(spark, "stores")
    if not stores_path:
        case_store.write_case_tables(rows, path)
        store.append_schedule_log(schedule, f"{path}/schedule_log")
    return store_checks.check_written_stores(
        case_store.read_cases(spark, path), case_store.read_parties(spark, path), case_store.read_case_parties(spark, path),
        store.read_schedule_log(spark, f"{path}/schedule_log"), rows, schedule, judges, courts)


# --- stores and marts -------------------------------------------------------------------------

def overwrite_schedule_day(spark, root, day=None, store_path: str | None = None):
    day = day or _latest_hearing_date(spark, root)
    path = store_path or fresh_folder(spark, "schedule-store")
    snap = H.schedule_snapshot(T.hearing_log(spark, root))
    store.overwrite_schedule_day(snap, path, day)
    return store.read_schedule_store(spark, path).where(F.col("scheduled_date") == F.lit(day))


def append_schedule_history(spark, root, history_path: str | None = None):
    path = history_path or fresh_folder(spark, "schedule-history")
    rows = T.hearing_log(spark, root)
    store.append_schedule_history(rows, path)
    store.append_schedule_history(rows, path)  # the second append adds nothing
    return store.read_schedule_history(spark, path)


def append_schedule_log(spark, root, log_path: str | None = None):
    path = log_path or fresh_folder(spark, "schedule-log")
    store.append_schedule_log(T.hearing_log(spark, root), path)
    return store.read_schedule_log(spark, path)


def mart_kpis(spark, root, mart_path: str | None = None):
    path = mart_path or fresh_folder(spark, "kpi-mart")
    store.mart_kpis(daily_kpis(spark, root), path)
    return store.read_kpi_mart(spark, path)


def mart_schedules(spark, root, mart_path: str | None = None):
    path = mart_path or fresh_folder(spark, "schedule-mart")
    store.mart_schedules(T.hearing_log(spark, root), path)
    return spark.read.parquet(path)


def mart_cases(spark, root, mart_path: str | None = None):
    path = mart_path or fresh_folder(spark, "case-mart")
    store.mart_cases(T.case_register(spark, root), path)
    return spark.read.parquet(path)


def cluster_by_date(spark, root, column: str = "scheduled_date", target: str | None = None):
    path = target or fresh_folder(spark, "clustered")
    store.cluster_by_date(T.hearing_log(spark, root), path, column, tiebreak=("case_id",))
    return spark.read.parquet(path).select(*SCHEDULE_COLUMNS)


def refresh_marts(spark, root, as_of=None, marts_root: str | None = None):
    from gavel.plans.marts import refresh_marts as refresh
    as_of = as_of or _latest_hearing_date(spark, root)
    base = marts_root or fresh_folder(spark, "marts")
    return refresh(T.hearing_log(spark, root), T.case_register(spark, root), as_of, base)
